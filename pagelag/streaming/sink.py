"""Streaming sink that writes micro-batches to a warehouse with exactly-once semantics."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame

from pagelag.session import apply_default_settings
from pagelag.sources.warehouse import Transaction, Warehouse

# Late rows must never be dropped, so state is never evicted and must be stored on disk rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_available_now(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[Transaction, DataFrame], None],
) -> None:
    """Process all rows that arrived since stream ``name`` last ran against this warehouse, then return.

    Each batch's writes are committed atomically with its batch ID. If the job fails between that commit and
    Spark's checkpoint commit, the replayed batch is detected by its ID and is not applied again. The
    checkpoint is stored inside the warehouse so that both are retained, moved and restored together. The
    stream fails if the tables were built with a different checkpoint, because batch IDs are not comparable
    across checkpoints.
    """

    def apply_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.transaction() as transaction:
            query_id = json.loads(
                warehouse.folder.read_text(f"streams/{name}/metadata")
            )["id"]
            if transaction.marks.setdefault(f"{name}.query_id", query_id) != query_id:
                raise RuntimeError(
                    f"The tables in {warehouse.root} were built with another checkpoint of {name}."
                )
            last_batch_id = transaction.marks.get(name, -1)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"The checkpoint of {name} is older than the tables in {warehouse.root}."
                )
            if batch_id == last_batch_id:
                # A replayed batch must still be fully consumed so that the state stores advance.
                batch_df.write.format("noop").mode("append").save()
            else:
                apply_batch(transaction, batch_df)
                transaction.marks[name] = batch_id

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(apply_batch_idempotently)
        .trigger(availableNow=True)
    )
    with apply_default_settings(stream.sparkSession, STATE_STORE_SETTINGS):
        query = writer.option(
            "checkpointLocation", f"{warehouse.root}/streams/{name}"
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
