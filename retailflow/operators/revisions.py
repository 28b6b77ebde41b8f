"""Merge-on-read request outcomes, so an iteration can update a few without rewriting the rest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from retailflow.sources.scratch import materialize


@dataclass(frozen=True)
class RevisedRows:
    """Materialized outcomes keyed by `seq`: base rows in `first` and any updates in `later`."""

    first: DataFrame
    later: DataFrame | None = None

    @property
    def rows(self) -> DataFrame:
        """The latest outcome of each request."""
        return (
            self.first if self.later is None else _upsert_by_seq(self.first, self.later)
        )

    def revised(self, updates: DataFrame) -> RevisedRows:
        """Return a copy with the already materialized `updates` upserted by `seq`."""
        merged_updates = (
            updates
            if self.later is None
            else materialize(_upsert_by_seq(self.later, updates))
        )
        return RevisedRows(self.first, merged_updates)

    def folded(self) -> DataFrame:
        """Return `rows` compacted into a single materialized table, for repeated reads."""
        return self.first if self.later is None else materialize(self.rows)


def symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows present in exactly one of two DataFrames. Each must be free of duplicates."""
    return (
        left.unionByName(right)
        .groupBy(left.columns)
        .count()
        .filter("count = 1")
        .drop("count")
    )


def _upsert_by_seq(base: DataFrame, updates: DataFrame) -> DataFrame:
    return base.join(updates, "seq", "left_anti").unionByName(updates)
