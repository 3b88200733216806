"""Shared building blocks for streaming jobs: the file source, state tables and job base class."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tieout.sources.tables import locate_table, get_schema_ddl
from tieout.storage.folders import Folder
from tieout.storage.scratch import scratch_space

# Spark writes this marker once a write completes. Clusters can disable it, so enable it explicitly.
SUCCESS_FILE = "_SUCCESS"
SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a Parquet file stream, using its declared schema."""
    reader = spark.readStream.schema(get_schema_ddl(table_name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores files that are more than a week older than the newest one.
    reader = reader.option("maxFileAge", "36500d")
    location = locate_table(spark, data_dir, table_name)
    if location.is_folder():
        return reader.parquet(location.path)
    # The file stream source accepts a single file only if the path is a glob.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


class BatchTable:
    """A Parquet table partitioned by `batch_id`, with idempotent writes for replayed batches.

    An interrupted batch is rewritten as a new `attempt` within its partition, and only the
    successful attempt is read. `merge` combines the rows of multiple batches on read. Files are
    sorted by `sort_by`, so a batch that filters on those columns can skip unrelated history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        sort_by: Sequence[str] = (),
    ):
        self._folder = Folder(spark, path)
        self._schema = schema
        self._merge = merge
        self._stored_by = sort_by

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch unless it is already committed. Its own rows must already be merged."""
        if self._finished(batch_id):
            return
        if self._stored_by:
            df = df.sortWithinPartitions(*self._stored_by)
        attempt_folder = self._folder / f"batch_id={batch_id}/attempt={uuid4().hex}"
        df.write.options(**SUCCESS_FILE_OPTIONS).parquet(attempt_folder.path)

    def is_empty(self) -> bool:
        """Return whether the table has no committed batches."""
        return not self._finished()

    def read(self) -> DataFrame:
        """Read the merged table as of the last committed batch."""
        paths = self._finished()
        df = self._rows_in(paths)
        return self._merge(df) if self._merge and len(paths) > 1 else df

    def unmerged(self) -> DataFrame:
        """Read all committed rows without merging, so that callers can filter them first."""
        return self._rows_in(self._finished())

    def added_by(self, batch_id: int) -> DataFrame:
        """Read the committed rows of one batch."""
        return self._rows_in(self._finished(batch_id))

    def _finished(self, batch_id: int | str = "*") -> list[str]:
        success_files = self._folder.matching(
            f"batch_id={batch_id}/attempt=*/{SUCCESS_FILE}"
        )
        return [
            "/".join([self._folder.path, *segments[:-1]]) for segments in success_files
        ]

    def _rows_in(self, paths: list[str]) -> DataFrame:
        return self._folder.spark.read.schema(self._schema).parquet(*paths)


class StreamJob(ABC):
    """A streaming job that stores its state tables and checkpoint under `output_dir`.

    Restarting with the same folder resumes from the checkpoint. An interrupted batch is replayed,
    and tables that have already committed it skip the write.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = str(output_dir)

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the state tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering at an interval such as `1 minute`.

        Without an interval, the query processes all available input and stops.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_space(self.spark):
                self.process(batch_df, batch_id)

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _table(
        self,
        name: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        sort_by: Sequence[str] = (),
    ) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.output_dir}/{name}", schema, merge, sort_by
        )
