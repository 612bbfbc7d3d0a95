"""File ingestion from landing folders with Structured Streaming."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tallyard.sources.folders import Folder
from tallyard.sources.readers import literal_table
from tallyard.sources.schemas import SCHEMAS, conform_to_schema
from tallyard.sources.scratch import short_lived_scratch
from tallyard.sources.tables import Load

BatchHandler = Callable[[DataFrame, Load], None]

# By default, Spark ignores files more than a week older than the newest file.
_READ_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "365000d"}


@dataclass(frozen=True)
class Feed:
    """A streaming file source and its trigger settings. Files are read oldest first.

    Without ``every``, a job processes the available files and returns. With a trigger interval such
    as ``"1 minute"``, it runs until stopped. ``batch_bytes`` limits the input per micro-batch.
    """

    landing: str
    every: str | None = None
    batch_bytes: int | None = None

    def reader(self, spark: SparkSession, schema: str) -> DataStreamReader:
        reader = spark.readStream.schema(schema).options(**_READ_OPTIONS)
        return (
            reader.option("maxBytesPerTrigger", self.batch_bytes)
            if self.batch_bytes
            else reader
        )

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Stream the landing folder's Parquet files using the declared schema of ``table_name``.

        If files already exist, one of them is validated against that schema first.
        """
        try:
            conform_to_schema(
                spark.read.parquet(self.landing, recursiveFileLookup=True), table_name
            )
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        return self.reader(spark, SCHEMAS[table_name]).parquet(self.landing)

    def start(
        self, stream: DataFrame, checkpoint: str, handler: BatchHandler
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch's new and updated rows to ``handler``.

        After a restart, the last batch may be replayed with the same rows and the same ``Load``.
        A new checkpoint resets batch ids to 0, so tables written with another checkpoint reject it.
        """

        def handle_batch(df: DataFrame, batch_id: int) -> None:
            # Stateful streams deliver batches in a session without AQE, which is needed for file
            # sizing and skew handling. A union inherits the session of its left side.
            batch_df = literal_table(stream.sparkSession, df.schema).union(df)
            metadata = json.loads(
                Folder(stream.sparkSession, checkpoint).read_text("metadata")
            )
            with short_lived_scratch():
                handler(batch_df, Load("stream", batch_id, metadata["id"]))

        trigger_options = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode("update").foreachBatch(handle_batch)
        return (
            writer.option("checkpointLocation", checkpoint)
            .trigger(**trigger_options)
            .start()
        )

    def each_batch(
        self, stream: DataFrame, checkpoint: str, handler: BatchHandler
    ) -> None:
        """Call ``start`` and block until the query terminates."""
        query = self.start(stream, checkpoint, handler)
        try:
            query.awaitTermination()
        finally:
            query.stop()
