"""Helpers for writing streaming micro-batches to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from hirescope.operators.frames import create_empty_df
from hirescope.sources.store import Transaction, Store, UnreadableStoreError


def start_foreach_batch(
    stream: DataFrame,
    store: Store,
    name: str,
    apply_batch: Callable[[Transaction, DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to `apply_batch`.

    With an `interval` such as "5 minutes", the query runs until stopped; without one, it processes
    the available data and terminates. Restarting with the same `name` resumes from the checkpoint.
    The batch id is committed atomically with the tables, so a batch that Spark replays after a
    crash is not applied twice.
    """
    batch_id_key = f"{name}_last_batch"
    checkpoint_dir = store.root / f"streams/{name}"
    if batch_id_key in store.latest().notes and not checkpoint_dir.exists():
        raise UnreadableStoreError(
            f"{checkpoint_dir} is gone, so it is unknown which files were loaded"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.latest().notes.get(batch_id_key, -1) >= batch_id:
            # Already committed, but streaming state only advances if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        # Adaptive query execution is disabled in a stateful query's session. The union rebinds the
        # batch to the store's session, where AQE can split skewed keys and balance file sizes.
        rebound_df = create_empty_df(store.spark, batch_df.schema).union(batch_df)
        with store.update() as txn:
            apply_batch(txn, rebound_df)
            txn.notes[batch_id_key] = batch_id

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", str(checkpoint_dir))
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears, however late it arrives.

    Streaming `dropDuplicates` shuffles every duplicate of a row to the same task, whereas an
    aggregation combines duplicates before the shuffle. A row is new if its earliest and latest
    batch timestamps are equal.
    """
    batch_time = col("_batch_time")
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min(batch_time) == F.max(batch_time)).alias("_new"))
        .where("_new")
        .drop("_new")
    )


def update_running_totals(
    txn: Transaction, table: str, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the non-key columns of `increments` to the totals in `table` and return the new totals."""
    combined_df = (
        increments.unionByName(txn.read(table)) if table in txn else increments
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in increments.columns if name not in keys
    )
    return txn.replace(table, combined_df.groupBy(*keys).agg(*sum_exprs))
