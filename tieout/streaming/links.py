"""Incrementally maintain the table of distinct links as link rows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tieout.operators.links import (
    LINK_COLUMNS,
    has_both_keys,
    keyed_links,
    blank_invalid_keys,
)
from tieout.streaming.base import StreamJob

LINK_COUNT_SCHEMA = """
    folder string, link_role string, customer string, partner string,
    occurrences bigint, first_seen_at timestamp, last_seen_at timestamp
"""


class LinkIngest(StreamJob):
    """Track each valid link's count and first/last seen times, and count rows with a missing key."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._tallies = self._table("links", LINK_COUNT_SCHEMA, _merge_link_counts)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        seen_at = col("modified_at")
        link_occurrences = blank_invalid_keys(keyed_links(batch)).withColumns(
            {"occurrences": lit(1), "first_seen_at": seen_at, "last_seen_at": seen_at}
        )
        self._tallies.add(batch_id, _merge_link_counts(link_occurrences))

    def result(self) -> DataFrame:
        return self._tallies.read().filter(has_both_keys())

    def dropped_rows(self) -> DataFrame:
        """Return the cumulative count of rows dropped for a blank key, per folder and role."""
        dropped_counts = self._tallies.read().filter(~has_both_keys())
        return dropped_counts.select(
            "folder", "link_role", col("occurrences").alias("rows_dropped")
        )


def _merge_link_counts(link_counts: DataFrame) -> DataFrame:
    return link_counts.groupBy(*LINK_COLUMNS).agg(
        F.sum("occurrences").alias("occurrences"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
    )
