"""Tests that a store publishes versions atomically, never reuses ids and never modifies its seed."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from retailflow.sources import files, scratch
from retailflow.sources.store import Append, ConcurrentWriteError, Merge, Replace, Store
from retailflow.sources.tables import read_table
from tests.shops import collect_as_dict, make_row


@pytest.fixture
def seeded(spark, make_shop, store_folder) -> Store:
    seed_dir = make_shop(
        publishers=[make_row("publishers", 1, "one"), make_row("publishers", 2, "two")]
    )
    return Store.open(spark, store_folder, seed=seed_dir)


def publishers(store: Store, names_by_id: dict[int, str | None]):
    values = ", ".join(
        f"({key}, {name!r})".replace("None", "NULL")
        for key, name in names_by_id.items()
    )
    return store.spark.sql(f"VALUES {values} AS given(publisher_id, name)")


def build_publishers_merge(store: Store, names_by_id: dict[int, str | None]) -> Merge:
    return Merge("publishers", publishers(store, names_by_id), col("name").isNull())


def read_publisher_names(store: Store) -> dict[int, str]:
    assert (
        store.read("publishers")
        .groupBy("publisher_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    return collect_as_dict(store.read("publishers"), "publisher_id", "name")


def test_later_merges_win_and_earlier_versions_stay_readable(spark, seeded):
    first_version = seeded.publish(
        [build_publishers_merge(seeded, {1: None, 2: "dos", 3: "tres"})]
    )
    second_version = first_version.publish(
        [build_publishers_merge(first_version, {1: "uno", 3: None})], batch=7
    )

    assert read_publisher_names(seeded) == {1: "one", 2: "two"}
    assert read_publisher_names(first_version) == {2: "dos", 3: "tres"}
    reopened_store = Store.open(spark, second_version.folder)
    assert (reopened_store.version, reopened_store.marks) == (2, {"batch": 7})
    assert read_publisher_names(reopened_store) == {1: "uno", 2: "dos"}


def test_publish_is_atomic_when_a_write_fails(spark, seeded):
    store = seeded.publish()
    failing_df = spark.sql(
        "SELECT 1 AS category_id, string(raise_error('disk full')) AS name"
    )
    with pytest.raises(PySparkException, match="disk full"):
        store.publish(
            [
                build_publishers_merge(store, {1: None}),
                Replace("categories", failing_df),
            ]
        )
    assert read_publisher_names(Store.open(spark, store.folder)) == {1: "one", 2: "two"}


def test_staged_writes_are_invisible_until_published(spark, seeded):
    staged_store = (
        seeded.publish()
        .stage([build_publishers_merge(seeded, {1: "a"})])
        .stage([build_publishers_merge(seeded, {1: "b"})])
    )
    assert read_publisher_names(Store.open(spark, staged_store.folder))[1] == "one"
    staged_store.publish()
    published_df = read_table(spark, staged_store.folder, "publishers")
    assert collect_as_dict(published_df, "publisher_id", "name")[1] == "b"


def test_publish_from_stale_version_raises_concurrent_write_error(spark, seeded):
    seeded.publish([build_publishers_merge(seeded, {1: "first"})])
    with pytest.raises(ConcurrentWriteError):
        seeded.publish([build_publishers_merge(seeded, {1: "second"})])
    assert read_publisher_names(Store.open(spark, seeded.folder))[1] == "first"


def test_deleted_id_is_not_reused_after_compaction(spark, seeded):
    store = seeded.publish([Append("publishers", publishers(seeded, {9: "nine"}))])
    store.publish([build_publishers_merge(store, {9: None})]).compact()

    compacted_store = Store.open(spark, store.folder)
    assert len(compacted_store.tables["publishers"]) == 1
    assert read_publisher_names(compacted_store) == {1: "one", 2: "two"}
    assert compacted_store.last_ids("publishers", "books") == {
        "publishers": 9,
        "books": 0,
    }


def test_tiered_compaction_of_small_writes_preserves_rows(seeded, monkeypatch):
    monkeypatch.setattr("retailflow.sources.store.MAX_PARTS", 4)
    rng, store, expected = random.Random(3), seeded, {1: "one", 2: "two"}
    for step in range(3, 14):
        if step % 3:
            names_by_id = {
                rng.randrange(1, step): rng.choice([None, f"v{step}"]) for _ in range(2)
            }
            store = store.publish([build_publishers_merge(store, names_by_id)])
        else:
            names_by_id = {step: "new"}
            store = store.publish(
                [Append("publishers", publishers(store, names_by_id))]
            )
        expected |= names_by_id
        parts_per_tier = Counter(part.tier for part in store.tables["publishers"][1:])
        assert max(parts_per_tier.values()) < 4 and max(parts_per_tier) <= 2
    assert store.tables["publishers"][0] == seeded.tables["publishers"][0]
    assert read_publisher_names(store) == {
        key: name for key, name in expected.items() if name
    }


def test_temporary_store_does_not_modify_seed_store(spark, seeded):
    live_store = seeded.publish([build_publishers_merge(seeded, {1: "live"})])
    paths_before = sorted(Path(live_store.folder).rglob("*"))
    temp_store = Store.open(spark, None, seed=live_store.folder)
    assert read_publisher_names(
        temp_store.publish([build_publishers_merge(temp_store, {2: None})])
    ) == {1: "live"}
    assert sorted(Path(live_store.folder).rglob("*")) == paths_before


def test_reading_missing_table_from_non_store_folder_raises(spark, tmp_path):
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        read_table(spark, str(tmp_path), "books")


def test_scratch_scope_removes_only_its_own_data(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        (scoped_df,) = scratch.materialize_all(spark.range(3))
        path = scoped_df.inputFiles()[0]
        assert files.get_absolute_path(spark, path).startswith(
            files.get_absolute_path(spark, scratch.get_checkpoint_dir(spark))
        )
    assert not files.exists(spark, path)
    assert outer_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work"}, sparkContext=spark_context
    )
    assert scratch.get_checkpoint_dir(configured_session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
