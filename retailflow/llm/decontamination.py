"""Benchmark decontamination using a size-partitioned MinHash containment search.

An item's containment is the fraction of its word shingles that occur in a document. Fixed-length
signatures cannot estimate it, because a short item is too small a part of a long document. As in
LSH Ensemble (Zhu et al., 2016), the indexed sets are therefore partitioned by size, and each
partition's sketch length is derived from its upper size bound:

* An item's sketch is its `k` smallest shingle hashes. The threshold limits how many of the item's
  shingles a match may be missing, and `k` exceeds that limit for the partition's largest item.
* A document's sketch is all of its hashes up to the largest one indexed in any partition whose
  items could fit in the document, so it grows with the document.
* A pair is a candidate if the document's sketch is missing no more than the allowed number of the
  item's min-hashes.

This filter has no false negatives. Candidates are verified against their full shingle sets. An item
shorter than the shingle width becomes a single shingle of its own width, and documents are shingled
at every width in use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from retailflow.llm.frames import (
    broadcast_if_small,
    evaluate_once,
    row_key,
    exclude_keys,
)
from retailflow.llm.texts import split_words_column
from retailflow.operators.joins import lookup_join
from retailflow.sources.scratch import materialize

# Min-hashes shared by even the weakest match, so one common phrase does not produce a candidate.
_EXTRA_MIN_HASHES = 3
_FLOAT_TOLERANCE = 1e-9


def flag_contaminated(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Flag each row of `docs` that contains at least `threshold` of any item's shingles.

    Returns `doc_id`, `contaminated`, `n_items`, and the best match's `containment` and `item_id`
    (0 and null if there is no match). Ties go to the lowest id. Case and punctuation are ignored.
    An item shorter than a shingle must match word for word. Texts are never truncated. Null texts
    and texts without words match nothing, and there are no matches if either table is empty. Each
    row is evaluated on its own text, even if its id is null or duplicated. Duplicate items count
    once, and other columns are ignored.
    """
    best_match = F.min(struct((-col("containment")).alias("rank"), "item_id"))
    matches_by_doc = _find_matches(docs, items, threshold, shingle_words).groupBy("key")
    match_stats = matches_by_doc.agg(
        count("*").alias("n_items"),
        F.max("containment").alias("containment"),
        best_match["item_id"].alias("item_id"),
    )
    doc_keys = docs.select("doc_id", row_key(docs).alias("key"))
    return lookup_join(doc_keys, match_stats, "key").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("containment", lit(0.0)).alias("containment"),
        "item_id",
    )


def find_contained_items(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return `doc_id`, `item_id` and `containment` for every match found by `flag_contaminated`."""
    matches = _find_matches(docs, items, threshold, shingle_words)
    return matches.select(col("key.id").alias("doc_id"), "item_id", "containment")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Drop the rows flagged by `flag_contaminated`, preserving all columns."""
    matches = _find_matches(docs, items, threshold, shingle_words)
    return exclude_keys(docs, materialize(matches.select("key").distinct()))


def _find_matches(
    docs: DataFrame, items: DataFrame, threshold: float, width: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = docs.select(row_key(docs).alias("key"), "text")
    index = materialize(_build_item_index(items, threshold, width))
    widths = sorted(index.agg(collect_set("width")).first()[0]) or [width]
    candidates = materialize(
        _find_candidate_pairs(_shingle_texts(texts, widths), index)
    )

    candidate_keys = broadcast_if_small(candidates.select("key"))
    doc_shingles = _shingle_texts(
        texts.join(candidate_keys, "key", "left_semi").dropDuplicates(["key"]), widths
    )
    item_shingles = lookup_join(
        candidates, index.select("item", col("shingles").alias("wanted")), "item"
    )
    containment = F.size(array_intersect("shingles", "wanted")) / F.size("wanted")
    scored_pairs = doc_shingles.join(item_shingles, "key").select(
        "key", col("item.id").alias("item_id"), containment.alias("containment")
    )
    return scored_pairs.filter(col("containment") >= threshold)


def _shingle_texts(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return `key` and `shingles` for all `widths` (ascending), dropping texts with no shingles."""
    tokenized = texts.select(
        "key", evaluate_once(split_words_column("text")).alias("words")
    )
    shingles = concat(*(_hash_shingles(lit(width)) for width in widths))
    return tokenized.filter(F.size("words") >= widths[0]).select(
        "key", evaluate_once(shingles).alias("shingles")
    )


def _hash_shingles(width: Column) -> Column:
    """Hash every n-gram of length `width` in the `words` column."""
    num_shingles = F.size("words") - width + 1
    starts = when(num_shingles > 0, sequence(lit(1), num_shingles)).otherwise(array())
    return transform(starts, lambda start: xxhash64(F.slice("words", start, width)))


def _build_item_index(items: DataFrame, threshold: float, width: int) -> DataFrame:
    """Compute each item's shingles, size partition, sketch and minimum overlaps for a match."""

    def max_missing(size: Column) -> Column:
        return floor(size * (1 - threshold) + _FLOAT_TOLERANCE).cast("int")

    texts = items.select(row_key(items, "item_id").alias("key"), "text").distinct()
    size = F.size("shingles")
    upper_bound = F.pow(lit(2), ceil(log2(size))).cast("long")
    sketch = F.slice("shingles", 1, max_missing(upper_bound) + _EXTRA_MIN_HASHES)
    return (
        texts.select("key", evaluate_once(split_words_column("text")).alias("words"))
        .withColumn("width", least(F.size("words"), lit(width)))
        .filter("width > 0")
        .withColumn(
            "shingles",
            evaluate_once(sort_array(array_distinct(_hash_shingles(col("width"))))),
        )
        .select(
            col("key").alias("item"),
            "width",
            "shingles",
            upper_bound.alias("partition"),
            sketch.alias("sketch"),
            (size - max_missing(size)).alias("needed_shingles"),
            (F.size(sketch) - max_missing(size)).alias("needed_minima"),
        )
    )


def _find_candidate_pairs(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Return the (document `key`, `item`) pairs whose sketches meet the required overlap."""
    # Only one row per power of two, so this is safe to collect.
    partitions = index.groupBy("partition").agg(
        F.min("needed_shingles").alias("smallest"),
        F.max(array_max("sketch")).alias("highest"),
    )
    hash_cutoff = lit(None).cast("long")
    for _, min_shingles, max_hash in partitions.collect():
        hash_cutoff = greatest(
            hash_cutoff, when(F.size("shingles") >= min_shingles, lit(max_hash))
        )
    doc_hashes = docs.select("key", hash_cutoff.alias("reach"), "shingles")
    doc_hashes = doc_hashes.select("key", "reach", explode("shingles").alias("minimum"))
    item_hashes = index.select(
        "item", "needed_minima", explode("sketch").alias("minimum")
    )
    hits = lookup_join(
        doc_hashes.filter("minimum <= reach"),
        broadcast_if_small(item_hashes),
        "minimum",
        "inner",
    )
    overlaps = hits.groupBy("key", "item", "needed_minima").agg(
        count_distinct("minimum").alias("shared")
    )
    return overlaps.filter("shared >= needed_minima").select("key", "item")
