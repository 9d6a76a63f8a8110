from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from hirescope.llm.sharding import assign_shards, permute, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    documents,
    with_extra_columns,
)
from tests.support import assert_rows, to_tuples


@pytest.mark.parametrize("count", [1, 2, 3, 7, 101, 1_024, 4_161])
def test_permute_is_a_bijection(spark, count):
    positions = spark.range(count).select(permute(col("id"), count, seed=1))
    assert sorted(position for (position,) in to_tuples(positions)) == list(
        range(count)
    )


def test_permute_handles_very_large_row_counts(spark):
    count = 10**12 + 39
    positions = to_tuples(
        spark.range(count - 500, count).select(permute(col("id"), count, seed=0))
    )
    assert len(set(positions)) == 500 and all(
        0 <= position < count for (position,) in positions
    )


def test_permutation_is_uncorrelated_with_input_order_and_other_seeds(spark):
    permuted_columns = (
        permute(col("id"), 5_000, seed).alias(f"seed{seed}") for seed in (1, 2)
    )
    ids, order_1, order_2 = np.array(
        to_tuples(spark.range(5_000).select("id", *permuted_columns))
    ).T
    for pair in (ids, order_1), (order_1, order_2), (order_1[1:], order_1[:-1]):
        assert abs(np.corrcoef(*pair)[0, 1]) < 0.06


def test_edge_case_and_duplicate_rows_shard_evenly_regardless_of_partitioning(
    spark, many_partitions
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "a second text"),
        *[(7, "repeated")] * 20,
    ]
    sharded_rows = to_tuples(assign_shards(documents(spark, rows), 5))
    assert Counter(row[:2] for row in sharded_rows) == Counter(rows)
    assert sorted(slot * 5 + shard for *_, shard, slot in sharded_rows) == list(
        range(len(rows))
    )
    assert_rows(
        assign_shards(documents(spark, rows[::-1]).repartition(7), 5), sharded_rows
    )


def test_colliding_columns_are_preserved_or_replaced(spark):
    docs = with_extra_columns(
        make_corpus(spark, "abc"), "row", "number", "_place", "Shard"
    )
    first_row = assign_shards(docs, 1).orderBy("slot").first()
    assert first_row[2:] == ("row", "number", "_place", "odd.`name", 0, 0)


def test_empty_corpus_has_no_shard_assignments(spark):
    assert assign_shards(make_corpus(spark, []), 24).collect() == []


def test_shards_are_written_in_slot_order(spark, tmp_path, many_partitions):
    write_shards(
        assign_shards(make_corpus(spark, map(str, range(200))), 2),
        str(tmp_path / "out"),
    )
    for shard in range(2):
        files = sorted(Path(tmp_path, "out", f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(100))
