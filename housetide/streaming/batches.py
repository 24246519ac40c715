"""Run a streaming query until all available data is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame


def process_available_batches(
    stream_df: DataFrame, location: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``process_batch`` on each micro-batch available since the last checkpoint.

    A failed batch is replayed with the same batch ID, so ``process_batch`` must be idempotent.
    """
    (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{location}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
