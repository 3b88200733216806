"""Tuning settings read from the Spark config. They affect work distribution, never results."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class IntSetting(NamedTuple):
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum rows for a single key in one task before the key is split across tasks.
ROWS_PER_TASK = IntSetting("spark.tieout.rowsPerTask", 200_000)

# Lookup joins on input below this size fit in one task and are not sampled for hot keys.
# Many-to-many joins are sampled regardless of size.
SKEW_CHECK_BYTES = IntSetting("spark.tieout.skewCheckBytes", 16 * 2**20)

# A computed table is broadcast only if it is within both limits, and shuffled otherwise.
BROADCAST_ROWS = IntSetting("spark.tieout.broadcastRows", 100_000)
BROADCAST_BYTES = IntSetting("spark.tieout.broadcastBytes", 16 * 2**20)

# Maximum edges in a subgraph for cycle detection to run within a single task.
EDGES_PER_TASK = IntSetting("spark.tieout.edgesPerTask", 200_000)

# Maximum lines per part of a text export. Each part is written by one task.
LINES_PER_PART = IntSetting("spark.tieout.linesPerPart", 1_000_000)
