"""Remove passages that already appear in an earlier document, using one FM-index per shard.

Querying every shard with every document would be quadratic, so shards are partitioned by content.
The anchor (minimizer) of a word window is its minimum k-gram hash (Schleimer et al., "Winnowing",
2003), and consecutive windows with the same anchor form a passage. Identical windows have identical
anchors, so a passage only has to be searched in its anchor's shard, and can be skipped if no other
document has that anchor. For most text, only the anchors are shuffled.

Each shard indexes its passages and then queries the index with them. At every word, backward search
finds the longest match in a document with a lower id; matches at least one window long are reported
as intervals. Identical passages are searched once for their first document and once for all later
ones. Hot anchors shared by many distinct passages, such as at the boundaries of a licence text,
would skew a single shard, so those passages are split again using whole windows as anchors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    isnull,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)
from xxhash import xxh3_64_intdigest

from retailflow.llm.fm_index import SEPARATOR, FMIndex
from retailflow.llm.frames import broadcast_if_small, evaluate_once, row_key, unpacked
from retailflow.llm.texts import apply_row_udf, apply_text_udf
from retailflow.operators.joins import lookup_join, union_by_name
from retailflow.operators.tasks import map_rows
from retailflow.sources.scratch import materialize

# Words are delimited by ASCII whitespace, matching the behaviour of `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PASSAGE_KEY = ["anchor", "digest"]
_PASSAGES_SCHEMA = "array<struct<anchor: long, digest: long, start: int, end: int>>"
_INTERVAL_SCHEMA = (
    "anchor long, digest long, first long, for_later boolean, from int, to int"
)
_REMOVAL_SCHEMA = (
    "struct<text: string, n_words: long, spans: array<struct<start: long, end: long>>>"
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Substring deduplication settings. `window` is the minimum duplicate length in words.

    The other settings affect performance only, never the result. A shard holds about `shard_words`
    words, and an anchor with more than `crowd` distinct passages is treated as hot and split again.
    """

    window: int = 50
    anchor_words: int = 12
    shard_words: int = 400_000
    crowd: int = 500

    def __post_init__(self):
        if not 1 <= self.anchor_words <= self.window:
            raise ValueError("anchor_words must lie between 1 and the window")

    def stretches(self, text: str) -> list[tuple[int, int, int, int]]:
        """Split a text into passages (`_PASSAGES_SCHEMA`). Each window is in exactly one passage."""
        words = text.encode().split()
        if len(words) < self.window:
            return []
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        anchors = np.correlate(
            hashes, np.full(self.anchor_words, _HASH_MULTIPLIER).cumprod()
        )
        kgrams_per_window = self.window - self.anchor_words + 1
        covered = 1
        while step := min(covered, kgrams_per_window - covered):
            anchors, covered = (
                np.minimum(anchors[:-step], anchors[step:]),
                covered + step,
            )

        is_start = np.append(True, anchors[1:] != anchors[:-1])
        starts = np.flatnonzero(is_start)
        # Only repetitive text keeps the same anchor for more than `kgrams_per_window` windows.
        lengths = np.diff(starts, append=len(anchors))
        for start, length in zip(
            starts[lengths > kgrams_per_window], lengths[lengths > kgrams_per_window]
        ):
            is_start[start : start + length : kgrams_per_window] = True
        starts = np.flatnonzero(is_start).tolist()
        ends = [start + self.window - 1 for start in (*starts[1:], len(anchors))]
        digests = np.uint64(
            [xxh3_64_intdigest(hashes[a:b]) for a, b in zip(starts, ends)]
        )
        signed_hashes = (
            values.view(np.int64).tolist() for values in (anchors[starts], digests)
        )
        return list(zip(*signed_hashes, starts, ends))


def remove_duplicate_substrings(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove from `text` every word window that also occurs in a document with a lower `doc_id`.

    Words are compared without normalization, and windows are matched against the original input.
    Each word is removed with its trailing whitespace; other formatting is preserved. Returns all
    rows and adds `n_words`, `n_removed` and `removed` (spans of zero-based `start` and `end` word
    offsets), overwriting existing columns with those names.

    Texts are never truncated. A null text stays null and has zero words, and a text shorter than
    one window is unchanged. Duplicates within a single document, or between rows with the same id,
    are kept. Rows with a null id are neither modified nor matched against. Empty input returns an
    empty DataFrame.
    """
    keyed_docs = docs.select(struct("*").alias("row"), row_key(docs).alias("key"))
    texts = keyed_docs.select("key", "key.id", "row.text").filter("id IS NOT NULL")
    spans = sort_array(collect_set(array("start", "end"))).alias("spans")
    duplicate_spans = materialize(
        _find_duplicate_spans(texts, config).groupBy("key").agg(spans)
    )

    affected_keys = broadcast_if_small(duplicate_spans.select("key"))
    affected_docs = keyed_docs.join(affected_keys, "key", "left_semi").join(
        duplicate_spans, "key"
    )
    removal = apply_row_udf(_remove_spans, _REMOVAL_SCHEMA, "row.text", "spans").alias(
        "removal"
    )
    cleaned = union_by_name(
        [affected_docs, keyed_docs.join(affected_keys, "key", "left_anti")]
    ).select("row", removal)
    n_removed = aggregate(
        "removal.spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    output_columns = {
        "text": coalesce("removal.text", "row.text"),
        "n_words": col("removal.n_words"),
        "n_removed": n_removed,
        "removed": col("removal.spans"),
    }
    return unpacked(cleaned, output_columns)


def _find_duplicate_spans(texts: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    """Return `key`, `start` and `end` of each span of `text` that also occurs under a lower `id`."""
    passage_columns = inline(apply_text_udf(config.stretches, "text", _PASSAGES_SCHEMA))
    occurrences = materialize(texts.select("key", "id", passage_columns))
    anchor_stats = occurrences.groupBy("anchor").agg(
        (F.min("id") < F.max("id")).alias("are_several")
    )
    candidates = materialize(
        lookup_join(
            occurrences, anchor_stats.filter("are_several"), "anchor", "left_semi"
        )
    )
    passages = materialize(_deduplicate_passages(candidates, texts))

    hot_anchors = passages.groupBy("anchor").count().filter(col("count") > config.crowd)
    hot_anchors = materialize(
        hot_anchors.filter(lit(config.anchor_words < config.window))
    )
    passages = lookup_join(passages, broadcast_if_small(hot_anchors), "anchor")
    partition_key = (
        when(isnull("count"), col("anchor")).otherwise(col("digest")).alias("route")
    )
    partitioned = passages.select(
        partition_key, *_PASSAGE_KEY, "first", "last", "text"
    ).repartition("route")
    matches = map_rows(
        partitioned.sortWithinPartitions("route"),
        lambda rows: _search_shards(rows, config),
        _INTERVAL_SCHEMA,
    )
    if not hot_anchors.isEmpty():
        hot_passages = passages.filter("count IS NOT NULL").select(
            struct(*_PASSAGE_KEY, "first").alias("key"),
            col("first").alias("id"),
            "text",
        )
        hot_matches = _find_duplicate_spans(
            hot_passages, replace(config, anchor_words=config.window)
        )
        matches = matches.union(hot_matches.select("key.*", lit(False), "start", "end"))

    doc_matches = lookup_join(
        candidates, materialize(matches), _PASSAGE_KEY, "inner"
    ).filter("for_later = (id > first)")
    return doc_matches.selectExpr(
        "key", "start + `from` AS start", "start + `to` AS end"
    )


def _deduplicate_passages(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct passage with its `text` and the `first` and `last` id containing it."""
    first_occurrence = F.min(
        struct(col("id").alias("first"), "key", "start", "end")
    ).alias("place")
    distinct_passages = candidates.groupBy(_PASSAGE_KEY).agg(
        first_occurrence, F.max("id").alias("last")
    )
    passage_list = collect_list(
        struct(*_PASSAGE_KEY, "last", "place.start", "place.end")
    ).alias("wanted")
    passages_by_doc = materialize(
        distinct_passages.groupBy("place.key").agg(passage_list)
    )

    def add_passage_text(passage: Column) -> Column:
        words = F.slice("words", passage.start + 1, passage.end - passage.start)
        return passage.withField("text", array_join(words, " ")).dropFields(
            "start", "end"
        )

    source_texts = texts.join(
        broadcast_if_small(passages_by_doc.select("key")), "key", "left_semi"
    )
    tokenized = source_texts.join(passages_by_doc, "key").withColumn(
        "words", evaluate_once(regexp_extract_all("text", lit(WORD_PATTERN), 0))
    )
    return tokenized.select(
        col("id").alias("first"), inline(transform("wanted", add_passage_text))
    )


def _search_shards(
    rows: Iterator[tuple], config: SubstringDedupConfig
) -> Iterator[tuple]:
    """Batch passages into shards without splitting a partition key; yield `_INTERVAL_SCHEMA` rows."""
    shard, word_count = [], 0
    for _, passages in groupby(rows, itemgetter(0)):
        for passage in passages:
            shard.append(passage[1:])
            word_count += passage[-1].count(" ") + 1
        if word_count >= config.shard_words:
            yield from _intervals(shard, config.window)
            shard, word_count = [], 0
    if shard:
        yield from _intervals(shard, config.window)


def _intervals(shard: Sequence[tuple], window: int) -> Iterator[tuple]:
    *_, first_ids, last_ids, texts = zip(*shard)
    # The empty string is encoded first and terminates every passage, so it acts as the separator.
    words = pc.split_pattern(pa.array(["", *(text + " " for text in texts)]), " ")
    symbols = words.flatten().dictionary_encode().indices.to_numpy()
    lengths = np.diff(words.offsets.to_numpy())
    first_rank, last_rank = np.unique([first_ids, last_ids], return_inverse=True)[
        1
    ].reshape(2, -1)
    index = FMIndex(symbols, np.repeat(np.append(0, first_rank), lengths))

    has_later_doc = first_rank < last_rank
    query_symbols = np.append(
        symbols, symbols[np.repeat(np.append(False, has_later_doc), lengths)]
    )
    match_lengths = index.matching_statistics(
        query_symbols, np.append(first_rank, last_rank[has_later_doc]), window
    )
    starts = np.flatnonzero(match_lengths >= window)
    ends = starts + match_lengths[starts]
    is_interval_start = starts > np.append(0, ends[:-1])
    starts = starts[is_interval_start]
    ends = ends[np.roll(is_interval_start, -1)]

    query_offsets = np.flatnonzero(query_symbols == SEPARATOR) + 1
    query_ids = np.searchsorted(query_offsets, starts, side="right") - 1
    passage_ids = np.append(np.arange(len(shard)), np.flatnonzero(has_later_doc))[
        query_ids
    ]
    columns = (
        passage_ids,
        query_ids >= len(shard),
        starts - query_offsets[query_ids],
        ends - query_offsets[query_ids],
    )
    for passage_id, *interval in zip(*(column.tolist() for column in columns)):
        yield *shard[passage_id][:3], *interval


def _remove_spans(text: str | None, spans: list[list[int]] | None) -> tuple:
    """Remove sorted word spans and return a `_REMOVAL_SCHEMA` row, with null text if unchanged."""
    data = (text or "").encode()
    if not spans:
        return None, len(data.split()), []
    merged = spans[:1]
    for start, end in spans:
        if start > merged[-1][1]:
            merged.append([start, end])
        merged[-1][1] = max(merged[-1][1], end)
    byte_values = np.frombuffer(b" " + data, np.uint8)
    is_whitespace = (byte_values == 0x20) | (
        (byte_values >= 0x09) & (byte_values <= 0x0D)
    )
    word_offsets = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(data)
    )
    boundaries = [0, *word_offsets[np.ravel(merged)], len(data)]
    cleaned = b"".join(
        data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return cleaned.decode(), len(word_offsets) - 1, list(map(tuple, merged))
