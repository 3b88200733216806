"""Spark sessions for the tests, and helpers to inspect query plans and count jobs."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tieout import settings
from tieout.session import session_builder

# These settings make a few hundred rows exercise the code paths for large and skewed inputs.
LARGE_SCALE_CONF = {
    settings.SKEW_CHECK_BYTES.key: "0",
    settings.ROWS_PER_TASK.key: "8",
    settings.BROADCAST_ROWS.key: "0",
    settings.LINES_PER_PART.key: "50",
    settings.EDGES_PER_TASK.key: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


def local_session() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = session_builder("tests").master("local[*]").config(map=conf).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def large_scale_session(spark: SparkSession) -> SparkSession:
    """Create a session that forces salting, shuffles and splitting, with a large UTC offset."""
    session = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        session.conf.set(key, value)
    return session


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the number of Spark jobs it triggers."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group, "")
    action()
    sc.setJobGroup("", "")
    return len(sc.statusTracker().getJobIdsForGroup(job_group))
