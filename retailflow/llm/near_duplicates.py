"""Near-duplicate detection using Order MinHash (Marçais et al., 2019) and banded alignment.

Two documents match if their edit similarity, 1 - (word edit distance / longer length), reaches a
threshold. Clusters are the connected components of the resulting match graph.

Each word k-mer is tagged with its occurrence index. For each hash table, the sketch lists the few
tagged k-mers with the smallest hashes in text order, so texts collide only if they agree in
content, repetition and order. Every colliding pair that could still merge two clusters is verified
exactly: it is either pruned by a lower bound on the edit distance or aligned. Pairs are compared
within tiles, which merge clusters incrementally and emit only the edges that caused a merge.

One edit every five words can destroy all five-word k-mers. Additional tables therefore use
three-word k-mers, of which two in five survive at that edit rate, and single words for short texts.

Unrelated documents that share a passage skew the buckets of its k-mers. These are re-bucketed by
their rarest words, at least one of which similar texts must share (the prefix filter of Chaudhuri
et al., 2006). If that saves no work, the skewed buckets are compared in full. Neither approach
loses a similar pair.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    min_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from retailflow.llm.alignment import is_within_edit_distance
from retailflow.llm.buckets import (
    TILE_ASSIGNMENT_SCHEMA,
    get_bucket_members,
    find_top_candidates,
    map_tiles,
    tile_seats,
)
from retailflow.llm.frames import broadcast_if_small
from retailflow.llm.texts import split_words
from retailflow.operators.components import with_component_id
from retailflow.operators.joins import lookup_join
from retailflow.operators.tasks import map_rows
from retailflow.sources.scratch import materialize

_SKETCH_SCHEMA = (
    "id long, text_hash long, digest binary, length long, words binary, parities binary, "
    "buckets array<long>"
)
_EDGE_SCHEMA = "id long, partner long"
_MIN_COLLISIONS = 3
# Hash bins for word frequencies. The counts only order the words, and any order gives exact results.
_WORD_BINS = 1 << 18
_PARITY_BITS_PER_WORD = 3
_MAX_HASHES_PER_BATCH = 1 << 18
_FLOAT_TOLERANCE = 1e-9
# Odd constants of the SplitMix64 generator.
_STEP, _MIX_1, _MIX_2 = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


@dataclass(frozen=True)
class Tables:
    """`count` LSH tables, each keyed on `minima` min-hash k-mers, for texts up to `max_words`."""

    count: int
    minima: int
    kmer_words: int
    max_words: float = math.inf

    def buckets(self, words: np.ndarray) -> np.ndarray:
        """Return one bucket key per table for a non-empty sequence of word hashes."""
        num_kmers = max(len(words) - self.kmer_words + 1, 1)
        kmers = np.zeros(num_kmers, np.uint64)
        for offset in range(min(self.kmer_words, len(words))):
            kmers = kmers * _STEP + words[offset : offset + num_kmers]
        kmer_hashes = _hash_with_occurrence(kmers)
        keys = _mix_hashes(
            np.arange(1, self.count + 1, dtype=np.uint64) * _STEP + self.kmer_words
        )
        multipliers = keys.astype(np.uint32) | np.uint32(1)

        positions = np.empty((self.count, self.minima), np.intp)
        batch_size = max(_MAX_HASHES_PER_BATCH // num_kmers, 1)
        for start in range(0, self.count, batch_size):
            hashes = multipliers[start : start + batch_size, None] * kmer_hashes.astype(
                np.uint32
            )
            for rank in range(self.minima):
                positions[start : start + batch_size, rank] = min_indices = (
                    hashes.argmin(axis=1)
                )
                hashes[np.arange(len(hashes)), min_indices] = np.iinfo(np.uint32).max
        for kmer_positions in np.sort(positions, axis=1).T:
            keys = _mix_hashes(keys + kmer_hashes[kmer_positions])
        return keys.view(np.int64)


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and LSH settings for near-duplicate detection.

    With the defaults, recall at similarity 0.8 exceeds 90% regardless of text length or edit
    positions. A bucket with more than `crowd` documents outside its largest cluster is split by
    rarest words, which never separates a similar pair. `block_size` limits task size and does not
    affect the result.
    """

    threshold: float = 0.8
    tables: tuple[Tables, ...] = (
        Tables(count=16, minima=2, kmer_words=5),
        Tables(count=56, minima=2, kmer_words=3),
        Tables(count=48, minima=4, kmer_words=1, max_words=50),
    )
    crowd: int = 1024
    block_size: int = 2048

    def allowed_edits(self, longer_length):
        """Return the maximum edit distance at which a pair still meets the threshold."""
        return np.floor((1 - self.threshold) * longer_length + _FLOAT_TOLERANCE).astype(
            np.int64
        )

    def are_similar(self, left: bytes, right: bytes) -> bool:
        """Return whether two packed sequences of word hashes meet the similarity threshold."""
        sequences = np.frombuffer(left, np.uint32), np.frombuffer(right, np.uint32)
        return is_within_edit_distance(
            *sequences, int(self.allowed_edits(max(map(len, sequences))))
        )

    def buckets(self, words: np.ndarray) -> np.ndarray:
        """Return bucket keys for non-empty `words` from all tables that apply to its length."""
        applicable = (
            tables for tables in self.tables if len(words) <= tables.max_words
        )
        return np.concatenate([tables.buckets(words) for tables in applicable])


def cluster_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Cluster near-duplicate documents, returning `doc_id`, `class_id` and `kept` for each row.

    `class_id` is the lowest id in the cluster, and `kept` is true for the document with that id.

    Case, punctuation and whitespace are ignored. A text without words matches only identical texts,
    and null text is treated as empty. Rows with the same `doc_id` count as one document,
    represented by the text with the smallest hash, and share its result. Rows with a null id are
    kept without being compared or clustered. Texts are never truncated; the cost of aligning two is
    their length times the largest shift between them. Empty input gives empty output, and other
    columns are ignored.
    """
    clusters = _assign_clusters(docs, method).select(
        col("id").alias("doc_id"), "class_id"
    )
    labelled = lookup_join(docs.select("doc_id"), clusters, "doc_id")
    return labelled.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return the full rows kept by `cluster_near_duplicates`, deduplicated by `doc_id`."""
    affected = materialize(
        _assign_clusters(docs, method).filter("id != class_id OR rows > 1")
    )
    affected_ids = broadcast_if_small(affected.select("id"))
    unaffected = docs.join(
        affected_ids, docs["doc_id"] == affected_ids["id"], "left_anti"
    )
    dup_ids = affected.filter("id = class_id").select("id")
    if dup_ids.isEmpty():
        return unaffected
    dup_rows = docs.join(
        broadcast_if_small(dup_ids), docs["doc_id"] == dup_ids["id"], "left_semi"
    )
    deduplicated = dup_rows.groupBy("doc_id").agg(
        min_by(struct("*"), xxhash64("text")).alias("row")
    )
    return unaffected.union(deduplicated.select("row.*"))


def _assign_clusters(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the `id`, `class_id` and input row count (`rows`) of each document."""
    texts = docs.filter("doc_id IS NOT NULL").select("doc_id", xxhash64("text"), "text")
    sketches = map_rows(
        texts, lambda rows: _compute_sketches(rows, method), _SKETCH_SCHEMA
    )
    # Materialize the generated row ids with their rows so they are stable for downstream reads.
    sketches = materialize(sketches.withColumn("row", monotonically_increasing_id()))
    documents = sketches.groupBy("id").agg(
        F.min(struct("text_hash", "row", "digest")).alias("first"),
        F.count("*").alias("rows"),
    )
    documents = documents.select("id", "first.row", "first.digest", "rows")
    # Collapse documents with identical words into one canonical document with the lowest id.
    min_ids = documents.groupBy("digest").agg(F.min("id").alias("original"))
    documents = materialize(lookup_join(documents, min_ids, "digest", "inner"))
    canonical = documents.filter("id = original").select("id", "row")
    duplicate_rows = materialize(
        sketches.select("row").join(canonical, "row", "left_anti")
    )
    unique_sketches = sketches.join(
        broadcast_if_small(duplicate_rows), "row", "left_anti"
    )

    def get_sketches(ids: DataFrame) -> DataFrame:
        """Return the sketches for `ids`, so that only these documents' words are shuffled."""
        needed = broadcast_if_small(
            materialize(canonical.join(ids.distinct(), "id", "left_semi"))
        )
        return sketches.join(needed, "row", "left_semi")

    def build_clusters(edges: DataFrame) -> DataFrame:
        components = with_component_id(canonical.select("id"), "id", edges)
        return components.select("id", col("group_id").alias("class"))

    members = get_bucket_members(unique_sketches)
    pairs = materialize(find_top_candidates(members, _MIN_COLLISIONS))
    pair_sketches = get_sketches(
        pairs.select(explode(array("id", "partner")).alias("id"))
    )
    seed_clusters = materialize(
        build_clusters(_aligned(pairs, pair_sketches.select("id", "words"), method))
    )

    def prune_assignments(tile, rows):
        return _Tile(tile, rows, method).hopeful_seats()

    def find_merge_edges(tile, rows):
        return _Tile(tile, rows, method).merging_links()

    members = _split_skewed_buckets(members, seed_clusters, get_sketches, method)
    assignments = tile_seats(members, seed_clusters, method.block_size)
    filter_cols = ["id", "length", "parities"]
    assignments = materialize(
        map_tiles(
            assignments,
            unique_sketches.select(filter_cols),
            prune_assignments,
            TILE_ASSIGNMENT_SCHEMA,
        )
    )
    doc_buckets = assignments.groupBy("id").agg(collect_set("bucket").alias("buckets"))
    candidate_docs = (
        get_sketches(assignments.select("id"))
        .select(*filter_cols, "words")
        .join(doc_buckets, "id")
    )
    clusters = build_clusters(
        seed_clusters.union(
            map_tiles(assignments, candidate_docs, find_merge_edges, _EDGE_SCHEMA)
        )
    )
    clusters = clusters.toDF("original", "class_id")
    return lookup_join(documents, clusters, "original", "inner").select(
        "id", "class_id", "rows"
    )


def _split_skewed_buckets(
    members: DataFrame, classes: DataFrame, get_sketches: Callable, method: OrderMinHash
) -> DataFrame:
    """Replace skewed buckets with one bucket per rare word, if that needs fewer tile assignments.

    Returns `bucket` and `id`. Any two similar documents that shared a bucket still share one.
    """

    def get_bucket_stats(df: DataFrame) -> DataFrame:
        counts = (
            df.join(classes, "id").groupBy("bucket", "class").count().groupBy("bucket")
        )
        others = F.sum("count") - F.max("count")
        assignments = F.sum("count") + others / method.block_size * (
            2 * F.max("count") + others
        )
        return counts.agg(others.alias("others"), assignments.alias("seats"))

    def estimate_cost(bucket_stats: DataFrame) -> float:
        return bucket_stats.filter("others > 0").agg(F.sum("seats")).first()[0] or 0

    large_buckets = materialize(
        members.groupBy("bucket").count().filter(col("count") > method.crowd)
    )
    if large_buckets.isEmpty():
        return members
    large_members = lookup_join(
        members, broadcast_if_small(large_buckets), "bucket", "left_semi"
    )
    skewed_stats = materialize(
        get_bucket_stats(large_members).filter(col("others") > method.crowd)
    )
    if skewed_stats.isEmpty():
        return members
    skewed_keys = broadcast_if_small(skewed_stats.select("bucket"))
    sketches = get_sketches(
        lookup_join(members, skewed_keys, "bucket", "left_semi").select("id")
    )
    rebucketed = get_bucket_members(
        _build_rare_word_buckets(sketches.select("id", "words"), method)
    )
    if estimate_cost(get_bucket_stats(rebucketed)) >= estimate_cost(skewed_stats):
        return members
    unskewed = lookup_join(members, skewed_keys, "bucket", "left_anti")
    return unskewed.select("bucket", "id").union(rebucketed.select("bucket", "id"))


def _build_rare_word_buckets(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    """Map `id` and `words` to prefix-filter `buckets`: the `allowed_edits + 1` rarest words.

    A similar text, whether longer or shorter, lacks at most `allowed_edits` of a text's
    occurrence-tagged words. The rarest word the two have in common is therefore in both prefixes.
    """

    def hash_words(words: bytes) -> np.ndarray:
        return _hash_with_occurrence(np.frombuffer(words, np.uint32).astype(np.uint64))

    def count_bins(rows):
        histogram = np.zeros(_WORD_BINS, np.int64)
        for _, words in rows:
            histogram[hash_words(words) % _WORD_BINS] += 1
        return zip(
            np.flatnonzero(histogram).tolist(), histogram[histogram > 0].tolist()
        )

    bin_totals = (
        map_rows(docs, count_bins, "bin long, count long").groupBy("bin").sum("count")
    )
    bins, totals = (column.to_numpy() for column in bin_totals.toArrow().columns)
    counts = np.zeros(_WORD_BINS, np.int64)
    counts[bins] = totals

    def select_rarest_words(rows):
        for doc_id, words in rows:
            keys = hash_words(words)
            rarest_first = keys[np.lexsort((keys, counts[keys % _WORD_BINS]))]
            yield doc_id, rarest_first[: method.allowed_edits(len(keys)) + 1].view(
                np.int64
            )

    return materialize(
        map_rows(docs, select_rarest_words, "id long, buckets array<long>")
    )


def _aligned(pairs: DataFrame, words: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the (`id`, `partner`) pairs that meet the similarity threshold."""

    def verify(rows):
        return (
            (doc_id, partner)
            for doc_id, partner, *packed in rows
            if method.are_similar(*packed)
        )

    with_left = lookup_join(pairs, words, "id", "inner")
    with_both = lookup_join(
        with_left, words.toDF("partner", "partner_words"), "partner", "inner"
    )
    return map_rows(
        with_both.select("id", "partner", "words", "partner_words"),
        verify,
        _EDGE_SCHEMA,
    )


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def _hash_with_occurrence(values: np.ndarray) -> np.ndarray:
    """Hash each value together with its number of previous occurrences."""
    order = np.argsort(values, kind="stable")
    sorted_values = values[order]
    occurrence = np.empty(len(values), np.uint64)
    occurrence[order] = np.arange(len(values)) - np.searchsorted(
        sorted_values, sorted_values
    )
    return _mix_hashes(values + occurrence * _STEP)


def _compute_sketches(rows: Iterator[tuple], method: OrderMinHash) -> Iterator[tuple]:
    for doc_id, text_hash, text in rows:
        encoded = map(str.encode, split_words(text or ""))
        words = np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64)
        if not len(words):
            yield doc_id, text_hash, xxh3_128_digest(
                (text or "").encode()
            ), 0, b"", b"", []
            continue
        num_bits = max(64, 1 << (_PARITY_BITS_PER_WORD * len(words)).bit_length())
        counts = np.bincount(
            (_hash_with_occurrence(words) % num_bits).astype(np.intp),
            minlength=num_bits,
        )
        yield (
            doc_id,
            text_hash,
            xxh3_128_digest(words.tobytes(), seed=1),
            len(words),
            words.astype(np.uint32).tobytes(),
            np.packbits(counts.astype(np.uint8) & 1).tobytes(),
            method.buckets(words),
        )


class _Tile:
    """The documents in one tile, sorted by ascending length."""

    def __init__(self, tile: tuple, rows: list[tuple], method: OrderMinHash):
        self.tile = tile
        self.method = method
        self.rows = sorted(rows, key=itemgetter(3, 1))
        sides, self.ids, classes, lengths, self.parities, *self.contents = zip(
            *self.rows
        )
        self.sides, self.classes, self.lengths = map(
            np.array, (sides, classes, lengths)
        )

    def hopeful_seats(self) -> Iterator[tuple]:
        """Return assignments for documents that have a candidate here, and so need their words."""
        has_candidate = np.zeros(len(self.rows), bool)
        for index, others in self.candidates():
            has_candidate[index] = has_candidate[others] = True
        return (
            (*self.tile, *self.rows[index][:3])
            for index in np.flatnonzero(has_candidate)
        )

    def merging_links(self) -> Iterator[tuple[int, int]]:
        """Align candidate pairs and yield the edges that merge two clusters.

        Skips pairs that share a lower-numbered bucket or whose clusters have already merged.
        """
        words, buckets = self.contents
        lower_buckets = [
            {bucket for bucket in keys if bucket < self.tile[0]} for keys in buckets
        ]
        for index, others in self.candidates():
            while len(others):
                other, others = others[0], others[1:]
                is_new_pair = lower_buckets[index].isdisjoint(lower_buckets[other])
                if is_new_pair and self.method.are_similar(words[index], words[other]):
                    yield self.ids[index], self.ids[other]
                    self.classes[self.classes == self.classes[other]] = self.classes[
                        index
                    ]
                    others = others[self.classes[others] != self.classes[index]]

    def candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each document's index with the indices of its candidates, closest first.

        Candidates are longer documents in other clusters that pass the length and parity bounds.

        A document's parity bits record whether each hash bin holds an odd number of its words. An
        insertion or deletion flips one bit, and a substitution flips at most two. This still holds
        after XOR-folding the longer document's bins down to the width of the shorter one.
        """
        lengths = self.lengths
        max_edits = self.method.allowed_edits(self.lengths)
        stops = np.searchsorted(lengths - max_edits, lengths, side="right").tolist()
        widths = [len(bitmap) // 8 for bitmap in self.parities]
        is_diagonal = self.tile[1] == self.tile[2]
        width = start = folded = None
        for index, stop in enumerate(stops):
            if stop <= index + 1:
                continue
            if widths[index] != width:
                width, start = widths[index], index
                bitmaps = self.parities[start : stops[bisect_right(widths, width) - 1]]
                folded = np.array([_xor_fold(bitmap, width) for bitmap in bitmaps])
            longer = slice(index + 1, stop)
            differences = (
                folded[index + 1 - start : stop - start] ^ folded[index - start]
            )
            bit_flips = np.bitwise_count(differences).sum(axis=1, dtype=np.int64)
            slack = 2 * max_edits[longer] - (
                bit_flips + lengths[longer] - lengths[index]
            )
            is_tile_pair = is_diagonal | (self.sides[longer] != self.sides[index])
            is_other_cluster = self.classes[longer] != self.classes[index]
            offsets = np.flatnonzero((slack >= 0) & is_tile_pair & is_other_cluster)
            if len(offsets):
                yield index, index + 1 + offsets[
                    np.argsort(-slack[offsets], kind="stable")
                ]


def _xor_fold(parities: bytes, width: int) -> np.ndarray:
    return np.bitwise_xor.reduce(np.frombuffer(parities, np.uint64).reshape(-1, width))
