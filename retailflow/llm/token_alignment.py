"""Align two tokenizers over a corpus, for distillation or model transfer between vocabularies.

Documents are deduplicated by full text, so each distinct text is tokenized and aligned only once;
duplicate counts are pre-aggregated before the shuffle. Alignments are materialized in a packed
format and used to compute corpus-wide counts of linked token id pairs, weighted by duplicate count.
Per-text metrics are derived from both and joined back to the documents on a hash of the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    inline,
    lit,
    sha2,
    shiftleft,
    shiftright,
    unhex,
)
from pyspark.sql.types import StructType

from retailflow.llm.token_pairs import (
    ID_BITS,
    PACKED_ALIGNMENT_SCHEMA,
    Aligner,
    Alignment,
    TokenizerPair,
)
from retailflow.operators.joins import lookup_join, union_by_name
from retailflow.operators.tasks import map_batches, map_rows
from retailflow.sources.scratch import materialize

_SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_LINK_METRICS_SCHEMA = "text_key binary, n_best long, count_sum long, rare array<struct<pair: long, links: long>>"


def text_key(text: str | Column) -> Column:
    """Return an alignment's join key: the SHA-256 of its text. Null text is treated as empty."""
    return unhex(sha2(coalesce(text, lit("")), 256))


def align_texts(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Materialize one row per distinct `text` with its `text_key`, `copies` count and alignment.

    The alignment follows `token_pairs.PACKED_ALIGNMENT_SCHEMA`; decode it with `Alignment.unpacked`.
    A space is prepended to the text, and special token strings are treated as plain text. A text
    that is null, empty, or does not round-trip byte for byte through both tokenizers has no tokens.
    Texts are never truncated. Every row counts toward `copies` regardless of its id; other columns
    are ignored.
    """
    worker_state = docs.sparkSession.sparkContext.broadcast({"tokenizers": tokenizers})

    def align_batches(batches):
        # Broadcast values are cached per Python worker, so its tasks all reuse one aligner.
        for keys, copies, texts in (batch.columns for batch in batches):
            if "aligner" not in worker_state.value:
                worker_state.value["aligner"] = Aligner(
                    worker_state.value["tokenizers"]
                )
            alignments = worker_state.value["aligner"].align(texts)
            for key, count, alignment in zip(
                keys.to_pylist(), copies.to_pylist(), alignments
            ):
                yield key, count, *alignment.packed()

    text_counts = docs.groupBy(coalesce("text", lit("")).alias("text")).count()
    keyed_texts = text_counts.select(text_key("text"), "count", "text")
    aligned = map_batches(
        keyed_texts,
        align_batches,
        f"text_key binary, copies long, {PACKED_ALIGNMENT_SCHEMA}",
    )
    return materialize(aligned, compression="zstd")


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Return the document frequency (`count`) of each linked pair of `a_id` and `b_id`.

    `is_best` flags the pairs with the highest count for their A id, including ties. These pairs
    define the mapping from one vocabulary to the other.
    """

    def count_batches(batches):
        for batch in filter(len, batches):
            copies, *fields = (column.to_pylist() for column in batch.columns)
            pairs_per_text = [
                Alignment.unpacked(*packed).pairs()[0] for packed in zip(*fields)
            ]
            pairs = pa.array(np.concatenate(pairs_per_text)).dictionary_encode()
            counts = np.zeros(len(pairs.dictionary), np.int64)
            np.add.at(
                counts,
                pairs.indices.to_numpy(),
                np.repeat(copies, list(map(len, pairs_per_text))),
            )
            yield pairs.dictionary.to_numpy(), counts

    partial_counts = map_batches(
        _select_packed_alignment(aligned, "copies"),
        count_batches,
        "pair array<long>, count array<long>",
    )
    total_counts = (
        partial_counts.select(inline(arrays_zip("pair", "count")))
        .groupBy("pair")
        .sum("count")
    )
    counts = materialize(
        total_counts.select(
            shiftright("pair", ID_BITS).alias("a_id"),
            col("pair").bitwiseAND(2**ID_BITS - 1).alias("b_id"),
            col("sum(count)").alias("count"),
        )
    )
    max_counts = counts.groupBy("a_id").agg(F.max("count").alias("highest"))
    counts_with_max = lookup_join(counts, max_counts, "a_id", "inner")
    return counts_with_max.selectExpr(
        "a_id", "b_id", "count", "count = highest AS is_best"
    )


def compute_link_metrics(
    aligned: DataFrame, pairs: DataFrame, max_broadcast: int = 1_000_000
) -> DataFrame:
    """Compute `n_a`, `n_b`, `n_groups`, `n_links`, `n_best` and `count_sum` per `text_key`.

    `n_best` is the number of links whose pair is flagged `is_best`, and `count_sum` is the sum of
    `count` over all links. Up to `max_broadcast` of the most frequent pairs are broadcast for
    map-side lookup. The rest use a shuffle join, which is small and free of hot keys because those
    pairs are rare.
    """
    pair_key = (shiftleft("a_id", ID_BITS) + col("b_id")).alias("pair")
    pairs = materialize(pairs.select(pair_key, col("is_best").cast("long"), "count"))
    broadcast_pairs = aligned.sparkSession.sparkContext.broadcast(
        _collect_top_pairs(pairs, max_broadcast)
    )

    def compute_partial_metrics(rows):
        top_pairs, is_best, counts = broadcast_pairs.value
        for key, *packed in rows:
            text_pairs, link_counts = Alignment.unpacked(*packed).pairs()
            indices = np.searchsorted(top_pairs, text_pairs)
            is_rare = top_pairs[indices] != text_pairs
            weights = np.where(is_rare, 0, link_counts)
            rare_pairs = list(
                zip(text_pairs[is_rare].tolist(), link_counts[is_rare].tolist())
            )
            yield key, weights @ is_best[indices], weights @ counts[indices], rare_pairs

    partial_metrics = materialize(
        map_rows(
            _select_packed_alignment(aligned, "text_key"),
            compute_partial_metrics,
            _LINK_METRICS_SCHEMA,
        )
    )
    rare_pairs = lookup_join(
        partial_metrics.select("text_key", inline("rare")), pairs, "pair", "inner"
    )
    metric_dfs = [
        aligned.select("text_key", *_SIZE_COLUMNS),
        partial_metrics.drop("rare"),
        rare_pairs.selectExpr(
            "text_key", "links * is_best AS n_best", "links * count AS count_sum"
        ),
    ]
    sums = (F.sum(name).alias(name) for name in (*_SIZE_COLUMNS, "n_best", "count_sum"))
    return union_by_name(metric_dfs).groupBy("text_key").agg(*sums)


def format_groups(aligned: DataFrame) -> DataFrame:
    """Format `groups` per `text_key` as `a1,a2|b1;a3|b2,b3`, or an empty string if it has no tokens.

    A group consists of the A and B tokens between two token boundaries shared by both tokenizers.
    """

    def format_rows(rows):
        id_strings = np.array([b"0"], "S8")
        for key, *packed in rows:
            alignment = Alignment.unpacked(*packed)
            max_id = int(max(alignment.a.max(initial=0), alignment.b.max(initial=0)))
            if max_id >= len(id_strings):
                id_strings = np.arange(2 * max_id).astype(
                    f"S{max(len(str(max_id)) + 2, 8)}"
                )
            yield key, alignment.listing(id_strings)

    return map_rows(
        _select_packed_alignment(aligned, "text_key"),
        format_rows,
        "text_key binary, groups string",
    )


def join_to_documents(docs: DataFrame, text_metrics: DataFrame) -> DataFrame:
    """Return `doc_id` and the per-text metrics for every row of `docs`, including duplicates."""
    keyed_docs = docs.select("doc_id", text_key("text").alias("text_key"))
    return lookup_join(keyed_docs, text_metrics, "text_key").drop("text_key")


def _select_packed_alignment(aligned: DataFrame, leading_column: str) -> DataFrame:
    return aligned.select(
        leading_column, *StructType.fromDDL(PACKED_ALIGNMENT_SCHEMA).names
    )


def _collect_top_pairs(pairs: DataFrame, limit: int) -> np.ndarray:
    """Collect the columns of up to `limit` most frequent pairs, sorted by pair, plus a sentinel."""
    if (total := pairs.count()) > limit:
        (threshold,) = pairs.approxQuantile("count", [1 - limit / total], 1e-4)
        pairs = pairs.filter(col("count") > threshold).limit(limit)
    columns = [column.to_numpy() for column in pairs.toArrow().sort_by("pair").columns]
    return np.append(columns, [[np.iinfo(np.int64).max], [0], [0]], axis=1)
