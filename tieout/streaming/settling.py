"""Detect which files have stopped changing, based on repeated observations."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from tieout.operators.skew import SkewedSide, join_summary
from tieout.streaming.base import StreamJob

OBSERVATION_SCHEMA = (
    "file_id bigint, seen_at timestamp, size_bytes bigint, modified_at timestamp"
)
STATUS_SCHEMA = """
    file_id bigint, looks bigint, state_changes bigint, last_seen_at timestamp,
    last_size_bytes bigint, stable_since timestamp, file_state string
"""
QUIET_PERIOD = timedelta(minutes=10)
TIME_BUCKET_SECONDS = 3600


class FileStabilityTracker(StreamJob):
    """Recompute the status of each file observed in a batch.

    A late-arriving observation can fall between two existing ones and add two state changes, so
    the full observation history is retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        quiet_period: timedelta = QUIET_PERIOD,
    ):
        super().__init__(spark, output_dir)
        self._quiet = quiet_period
        self._looks = self._table(
            "looks", OBSERVATION_SCHEMA, lambda df: df.distinct(), ["file_id"]
        )
        self._statuses = self._table("statuses", STATUS_SCHEMA, _get_latest_statuses)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._looks.add(batch_id, batch.distinct())
        observations = self._looks.unmerged()
        if batch_id > 0:
            batch_file_ids = batch.select("file_id").distinct()
            observations = join_summary(
                SkewedSide(observations, ["seen_at"]), batch_file_ids, ["file_id"]
            ).distinct()
        self._statuses.add(batch_id, compute_file_statuses(observations, self._quiet))

    def result(self) -> DataFrame:
        return self._statuses.read()


def compute_file_statuses(
    observations: DataFrame, quiet_period: timedelta = QUIET_PERIOD
) -> DataFrame:
    """Count each file's state changes in event-time order and determine whether it has settled.

    `observations` must already be deduplicated. Aggregation runs in two stages, per file and hour
    and then per file, so a file with far more observations than the others does not skew one task.
    """
    state = struct("size_bytes", "modified_at")
    initial_segments = observations.select(
        "file_id",
        floor(unix_seconds("seen_at") / TIME_BUCKET_SECONDS).alias("hour"),
        lit(1).alias("looks"),
        lit(0).alias("state_changes"),
        col("seen_at").alias("last_seen_at"),
        col("seen_at").alias("stable_since"),
        state.alias("first_state"),
        state.alias("last_state"),
    )
    last_state = col("last_state")
    stable_micros = unix_micros("last_seen_at") - unix_micros("stable_since")
    file_state = (
        when(
            last_state["size_bytes"].isNull() | last_state["modified_at"].isNull(),
            "gone",
        )
        .when(stable_micros >= quiet_period // timedelta(microseconds=1), "settled")
        .otherwise("unsettled")
    )
    return _merge_segments(
        _merge_segments(initial_segments, "file_id", "hour"), "file_id"
    ).select(
        "file_id",
        "looks",
        "state_changes",
        "last_seen_at",
        last_state["size_bytes"].alias("last_size_bytes"),
        "stable_since",
        file_state.alias("file_state"),
    )


def _merge_segments(segments: DataFrame, *keys: str) -> DataFrame:
    """Merge consecutive observation segments into one segment per group of `keys`."""
    previous_state = lag("last_state").over(
        Window.partitionBy(*keys).orderBy("last_seen_at")
    )
    starts_new_state = col("opens_state")
    has_new_state = starts_new_state | (col("state_changes") > 0)
    return (
        segments.withColumn(
            "opens_state", ~col("first_state").eqNullSafe(previous_state)
        )
        .groupBy(*keys)
        .agg(
            F.sum("looks").alias("looks"),
            (F.sum("state_changes") + count_if(starts_new_state) - 1).alias(
                "state_changes"
            ),
            F.max("last_seen_at").alias("last_seen_at"),
            F.max(when(has_new_state, col("stable_since"))).alias("stable_since"),
            min_by("first_state", "last_seen_at").alias("first_state"),
            max_by("last_state", "last_seen_at").alias("last_state"),
        )
    )


def _get_latest_statuses(statuses: DataFrame) -> DataFrame:
    """Return each file's latest status, which is the one with the highest observation count."""
    latest_status = max_by(struct(*statuses.columns), "looks").alias("status")
    return statuses.groupBy("file_id").agg(latest_status).select("status.*")
