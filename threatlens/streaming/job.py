"""Base class for streaming jobs that merge micro-batches into tables exactly once."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from threatlens.schemas import TABLE_SCHEMAS


def read_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files under ``path`` as a stream, using the schema of ``table_name``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "recursiveFileLookup", "true"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``location``.

    After a failure, Spark retries the last micro-batch. Its writes reuse the same idempotency tag,
    so those already committed are skipped and only the remaining ones are applied.

    Dictionaries and models are applied per micro-batch in ``merge``. They can be of any size,
    since a micro-batch can be joined and aggregated like any static DataFrame.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def start(self, *streams: DataFrame, **trigger_options: object) -> StreamingQuery:
        """Start the query or resume from its checkpoint. The default trigger is ``availableNow``."""

        def merge_batch(batch: DataFrame, batch_id: int) -> None:
            # Batch ids restart with a new checkpoint, whose new query id keeps the tag unique.
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.merge(batch, f"{query_id}-{batch_id}")

        return (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation", f"{self.location}/_progress/{type(self).__name__}"
            )
            .trigger(**(trigger_options or {"availableNow": True}))
            .foreachBatch(merge_batch)
            .start()
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        [stream] = streams
        return stream

    @abstractmethod
    def merge(self, batch: DataFrame, tag: str) -> None:
        """Process one micro-batch, using ``tag`` as the idempotency key for every write."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table."""
