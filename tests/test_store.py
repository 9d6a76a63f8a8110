"""Tests for atomic updates to versioned tables."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, when

from hirescope.schemas import SchemaMismatchError
from hirescope.sources.files import HadoopPath
from hirescope.sources.store import Store, UnreadableStoreError
from tests.support import assert_rows, inject_failure


def test_table_can_be_read_and_overwritten_in_one_transaction(spark, store):
    with store.update() as txn:
        txn.replace("numbers", spark.range(3))
    previous_version_df = store.read("numbers")
    with store.update() as txn:
        txn.replace("numbers", txn.read("numbers").select((col("id") + 10).alias("id")))
    assert_rows(store.read("numbers"), zip([10, 11, 12]))
    assert_rows(previous_version_df, zip(range(3)))


def test_failed_multi_table_transaction_commits_nothing(spark, store):
    with store.update() as txn:
        txn.replace("first", spark.range(1))
    with pytest.raises(Exception, match="disk on fire"), store.update() as txn:
        txn.replace("first", spark.range(5))
        txn.notes["progress"] = 1
        txn.replace("second", inject_failure(spark.range(5), "id", col("id") == 3))
    latest = store.latest()
    assert (latest.read("first").count(), "second" in latest, latest.notes) == (
        1,
        False,
        {},
    )


def test_concurrent_write_conflict_rejects_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.update() as slow_txn:
        slow_txn.replace("numbers", spark.range(1))
        with store.update() as fast_txn:
            fast_txn.replace("numbers", spark.range(2))
    assert store.read("numbers").count() == 2


def test_latest_finds_new_versions_without_directory_listing(spark, store, monkeypatch):
    other_store = Store(spark, str(store.root))
    with other_store.update():
        pass
    assert store.latest().number == other_store.latest().number == 1
    monkeypatch.delattr(HadoopPath, "names")
    for version in (2, 3):
        with other_store.update() as txn:
            txn.notes["written"] = version
    assert store.latest().notes == {"written": 3}


def test_append_rejects_schema_mismatch(spark, store):
    with store.update() as txn:
        txn.append("numbers", spark.range(1))
        with pytest.raises(SchemaMismatchError, match="id is string, not bigint"):
            txn.append("numbers", spark.range(1).select(col("id").cast("string")))


def test_route_creates_empty_tables_for_targets_without_rows(spark, store):
    with store.update() as txn:
        txn.route(spark.range(2), lit("good"), {"good": ["id"], "bad": ["id"]})
    assert (store.read("good").count(), store.read("bad").count()) == (2, 0)


def test_non_store_directory_raises_unreadable_store_error(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(UnreadableStoreError):
        Store(spark, str(tmp_path / "plain")).latest()


def test_corrupt_version_file_raises_unreadable_store_error(spark, store):
    with store.update() as txn:
        txn.replace("numbers", spark.range(1))
    Path(str(store.root), "versions", "00000001.json").write_text("{")
    with pytest.raises(UnreadableStoreError):
        store.latest()


def test_only_replaced_partitions_are_reported_unused(spark, store):
    parity = (col("id") % 2).cast("string")
    with store.update() as txn:
        txn.replace_partitions("numbers", spark.range(4), parity)
    initial_dirs = store.latest().folders("numbers")
    assert store.unused_folders() == []
    with store.update() as txn:
        txn.replace_partitions("numbers", spark.range(7, 8), parity)
    assert_rows(store.read("numbers"), zip([0, 2, 7]))
    assert store.unused_folders() == [initial_dirs["1"]]


def test_partitioned_table_rejects_append_and_compaction(spark, store):
    with store.update() as txn:
        txn.replace_partitions("numbers", spark.range(2), lit("only"))
        with pytest.raises(ValueError, match="by partition"):
            txn.append("numbers", spark.range(1))
    with pytest.raises(ValueError, match="needs no compacting"):
        store.compact("numbers")


@pytest.mark.parametrize("sort_by", [(), ("id",)])
def test_compaction_preserves_rows_and_metadata(spark, store, sort_by):
    for batch_id in range(3):
        with store.update() as txn:
            txn.append("numbers", spark.range(2))
            txn.notes["batch"] = batch_id
    store.compact("numbers", sort_by)
    assert_rows(store.read("numbers"), zip([0, 1] * 3))
    assert (len(store.read("numbers").inputFiles()), store.latest().notes) == (
        1,
        {"batch": 2},
    )


def test_large_partition_is_written_by_multiple_tasks(spark, store, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    partition_key = when(col("id") < 10, "small").otherwise("large")
    with store.update() as txn:
        txn.replace_partitions("numbers", spark.range(0, 200_000, 1, 8), partition_key)
    assert len(txn.read("numbers", ["small"]).inputFiles()) == 1
    assert len(txn.read("numbers", ["large"]).inputFiles()) > 4
