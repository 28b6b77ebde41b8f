"""Write-audit-publish: check staged tables for new orphans and duplicate ids before publishing."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnotnull, lit, when

from retailflow.errors import InconsistentStoreError
from retailflow.operators.joins import fits_one_task, union_by_name, estimate_task_count
from retailflow.operators.tasks import compute_partial_counts
from retailflow.schema import PARENT_TABLES, SHOP_TABLES, get_child_references
from retailflow.session import map_concurrently
from retailflow.sources.store import Store, Write

logger = logging.getLogger(__name__)

ROW_KEY_COLUMNS = ["table_name", "row_id"]


def select_parent_ids(rows: DataFrame, parent: str, *extra_exprs: str) -> DataFrame:
    """Select the rows' parent table ids as `table_name` and `row_id`, plus any extra expressions."""
    key = SHOP_TABLES[parent].id_column
    return rows.selectExpr(
        f"'{parent}' AS table_name", f"{key} AS row_id", *extra_exprs
    )


def count_rows_per_id(store: Store, parent: str) -> DataFrame:
    """Count rows per parent id, with one count column for the parent and one per child table.

    Uses a single shuffle of narrow rows. For large tables, the partition count scales with their
    size, and child ids are pre-aggregated in bounded chunks so that a hot key does not cause skew.
    """
    key = SHOP_TABLES[parent].id_column
    table_names = _get_parent_and_child_tables(store, parent)
    total_bytes = sum(map(store.written_bytes, table_names))

    def get_partial_counts(name: str) -> DataFrame:
        if name == parent or fits_one_task(total_bytes):
            return store.read(name).filter(isnotnull(key)).selectExpr(key, "1L AS rows")
        return compute_partial_counts(store.read(name), key)

    ids = union_by_name(
        get_partial_counts(name).withColumn("origin", lit(i))
        for i, name in enumerate(table_names)
    )
    if not fits_one_task(total_bytes):
        ids = ids.repartition(estimate_task_count(store.spark, total_bytes), key)
    count_exprs = (
        expr(f"sum(IF(origin = {i}, rows, 0)) AS {name}")
        for i, name in enumerate(table_names)
    )
    return ids.groupBy(key).agg(*count_exprs)


def publish_checked(
    store: Store, writes: Iterable[Write], parents: Sequence[str] = PARENT_TABLES
) -> Store:
    """Publish the writes, or raise if they increase the duplicate id or orphan counts of `parents`.

    The counts are published with a fingerprint of the table state, so the next check can reuse them.
    """
    staged = store.stage(writes)
    changed = [
        name
        for name in parents
        if _get_state_fingerprint(store, name) != _get_state_fingerprint(staged, name)
    ]

    def get_violation_counts(item: tuple[Store, str]) -> Counter:
        snapshot, name = item
        cached = store.marks.get(_marker_key(name), {})
        if cached.get("state") != _get_state_fingerprint(snapshot, name):
            return _faults(snapshot, name)
        return Counter({(name, child): count for child, count in cached["faults"]})

    violations = map_concurrently(
        store.spark, get_violation_counts, product((store, staged), changed)
    )
    before = sum(violations[: len(changed)], Counter())
    after = sum(violations[len(changed) :], Counter())
    logger.info(
        "orphans and repeated ids before: %s; after: %s", dict(before), dict(after)
    )
    if new_violations := after - before:
        raise InconsistentStoreError(
            f"New orphans or repeated ids: {dict(new_violations)}"
        )
    markers = {
        _marker_key(name): {
            "state": _get_state_fingerprint(staged, name),
            "faults": [[child, count] for (_, child), count in counts.items()],
        }
        for name, counts in zip(changed, violations[len(changed) :])
    }
    return staged.publish(**markers)


def _marker_key(parent: str) -> str:
    return f"faults_of_{parent}"


def _get_parent_and_child_tables(store: Store, parent: str) -> list[str]:
    return [
        parent,
        *(
            child.name
            for child, _ in get_child_references(parent)
            if child.name in store.tables
        ),
    ]


def _get_state_fingerprint(store: Store, parent: str) -> dict[str, list[str]]:
    """Return a fingerprint that changes on every write to the parent table or its child tables."""
    return {
        name: store.state(name) for name in _get_parent_and_child_tables(store, parent)
    }


def _faults(store: Store, parent: str) -> Counter:
    """Count orphans, keyed by `(parent, child)`, and duplicate ids, keyed by `(parent, None)`."""
    _, *children = _get_parent_and_child_tables(store, parent)
    duplicate_count = F.sum(greatest(col(parent) - 1, lit(0)))
    orphan_counts = (F.sum(when(col(parent) == 0, col(child))) for child in children)
    totals = (
        count_rows_per_id(store, parent).agg(duplicate_count, *orphan_counts).first()
    )
    return Counter(
        {(parent, child): n or 0 for child, n in zip([None, *children], totals)}
    )
