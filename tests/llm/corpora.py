"""Synthetic corpus helpers and pure-Python reference implementations for the operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id",
    "key",
    "row",
    "size",
    "words",
    "class",
    "rank",
    "score",
    "spans",
    "count",
    "_cell",
)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], id_column: str = "doc_id"
) -> DataFrame:
    """Create an (ID, text) DataFrame with extra columns that collide with operator column names."""
    df = spark.createDataFrame(list(rows), f"{id_column} long, text string").coalesce(2)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def random_words(
    rng: random.Random, count: int, syllables: str = "ba de ki lo mu na ri so tu"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], edits: int
) -> list[str]:
    """Return a copy of `words` with `edits` random substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(edits):
        index, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[index : index + num_removed] = random_words(rng, num_added)
    return words


def edit_distance(left: Sequence, right: Sequence) -> int:
    previous_row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        current_row = [i]
        for j, right_item in enumerate(right):
            current_row.append(
                min(
                    previous_row[j] + (left_item != right_item),
                    previous_row[j + 1] + 1,
                    current_row[-1] + 1,
                )
            )
        previous_row = current_row
    return previous_row[-1]


def components(ids: Iterable[int], edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    component_by_id = {node: {node} for node in ids}
    for src, dst in edges:
        if component_by_id[src] is not component_by_id[dst]:
            merged = component_by_id[src] | component_by_id[dst]
            component_by_id.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_id.items()}
