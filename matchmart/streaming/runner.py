"""Write a stream to the warehouse with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from matchmart.sources.warehouse import Load, Warehouse

ApplyBatch = Callable[[Load, DataFrame], None]


def process_available_batches(
    stream: DataFrame, warehouse: Warehouse, job: str, apply_batch: ApplyBatch
) -> None:
    """Process all available data in the stream, one load per micro-batch, and then stop.

    The checkpoint is stored in the warehouse folder under the job's name. Spark replays a batch if
    it stops before committing it, so each load publishes the batch ID atomically with its tables,
    and batches that are already published are skipped. All state is stored in those tables.
    """
    marker_key = f"{job}:batch"

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        with warehouse.load() as load:
            if batch_id > load.markers.get(marker_key, -1):
                apply_batch(load, batch)
                load.markers[marker_key] = batch_id

    query = (
        stream.writeStream.foreachBatch(publish_batch)
        .option("checkpointLocation", f"{warehouse.root}/streams/{job}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
