"""A streaming file source with the checkpoint and trigger settings for one query."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from starmart.lake.paths import Location
from starmart.lake.scratch import discarding_steps


@dataclass(frozen=True)
class FileStream:
    """A stream of immutable files added atomically under `path`, tracked in `checkpoint`.

    A query processes the available files and stops, unless a trigger `interval` such as "1 minute"
    keeps it running. Either way, restarting with the same checkpoint resumes where it left off.
    """

    spark: SparkSession
    path: Location
    checkpoint: Location
    interval: str | None = None
    files_per_batch: int = 10_000

    def reader(self, schema: StructType | str) -> DataStreamReader:
        """Return a stream reader with an explicit schema. The caller sets the format."""
        # The default maxFileAge silently skips files modified over a week before the newest one.
        return self.spark.readStream.schema(schema).options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=self.files_per_batch,
            maxFileAge="36500d",
        )

    def rows(self, schema: StructType) -> DataFrame:
        """Read incoming Parquet files as a streaming DataFrame."""
        return self.reader(schema).parquet(str(self.path))

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a writer with this stream's checkpoint and trigger. The caller sets the sink."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.trigger(**trigger)
        return writer.option("checkpointLocation", str(self.checkpoint))

    def start(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls `write_batch(batch_df, batch_name)` for each micro-batch.

        Batch names are unique across queries and stable when a micro-batch is replayed after a
        restart, so `write_batch` can overwrite the output of the previous attempt.
        """

        @discarding_steps()
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            write_batch(batch_df, f"stream-{query_id}-{batch_id:08d}")

        return self.writer(df).outputMode(mode).foreachBatch(process_batch).start()
