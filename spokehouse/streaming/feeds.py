"""Stream Parquet files from an input directory and apply each micro-batch to a table store exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spokehouse.runtime.scratch import short_lived_scratch
from spokehouse.sources.schemas import INPUT_SCHEMAS
from spokehouse.sources.store import TableStore


def read_feed(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the files that arrive in ``input_dir``, using the declared schema of the raw ``table``."""
    return (
        spark.readStream.schema(INPUT_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def start_store_sink(
    stream_df: DataFrame,
    location: str,
    process_batch: Callable[[TableStore, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that applies the stream's new or updated rows to the store at ``location``.

    Each micro-batch's writes are committed atomically with its batch id. If Spark replays a batch
    after a failure, it is skipped if already committed and reprocessed otherwise.

    Args:
        every: A trigger interval such as ``"5 minutes"``. If omitted, the query processes all
            available files and stops.
    """
    spark = stream_df.sparkSession

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(spark, location)
        if batch_id > store.notes.get("batch_id", -1):
            with short_lived_scratch(spark):
                process_batch(store, batch_df)
            store.commit(batch_id=batch_id)
        else:
            # Spark's state store only advances if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{location}/_checkpoint"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(process_batch_once).start()
