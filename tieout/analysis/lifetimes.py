"""Track when findings opened and closed, using the reports archived across run dates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lead,
    lit,
    max_by,
    row_number,
    struct,
)

from tieout.operators.skew import SkewedSide, join_summary
from tieout.plans.deliveries import FAILED
from tieout.sinks.reports import ReportSet

SHEET_KEY = ["group_name", "folder"]
FINDING_KEY = [*SHEET_KEY, "customer", "verdict_label"]


def finding_lifetimes(archive: ReportSet) -> DataFrame:
    """Return one row per finding and streak of consecutive runs reporting it, ignoring partners.

    Only runs that checked the finding's folder count, so a day on which its group was not run or
    its files failed to load neither closes nor reopens it. `closed_on` is the date of the first run
    without the finding, and `last_lines` is its line count in the last run that reported it.
    """
    line_counts = archive.mismatch.groupBy(*FINDING_KEY, "run_date").agg(
        count("*").alias("lines")
    )
    occurrences = join_summary(
        SkewedSide(line_counts, ["customer"]),
        _numbered_runs(archive),
        [*SHEET_KEY, "run_date"],
    )
    # Gaps and islands: a finding has at most one row per run, so this is constant within a streak.
    streak_id = col("run_no") - row_number().over(
        Window.partitionBy(FINDING_KEY).orderBy("run_no")
    )
    return (
        occurrences.withColumn("series", streak_id)
        .groupBy(*FINDING_KEY, "series")
        .agg(
            F.min("run_date").alias("opened_on"),
            max_by("next_run_date", "run_no").alias("closed_on"),
            count("*").cast("int").alias("runs_open"),
            max_by("lines", "run_no").alias("last_lines"),
        )
        .drop("series")
    )


def backlog(archive: ReportSet) -> DataFrame:
    """Count the findings opened, closed and still open per folder and run."""
    events = array(
        struct(col("opened_on").alias("run_date"), lit(True).alias("opens")),
        struct(col("closed_on").alias("run_date"), lit(False).alias("opens")),
    )
    counts = (
        finding_lifetimes(archive)
        .select(*SHEET_KEY, inline(events))
        .groupBy(*SHEET_KEY, "run_date")
        .agg(count_if("opens").alias("opened"), count_if(~col("opens")).alias("closed"))
    )
    cumulative_window = Window.partitionBy(SHEET_KEY).orderBy("run_date")
    still_open = (
        F.sum(col("opened") - col("closed")).over(cumulative_window).alias("still_open")
    )
    runs = (
        _numbered_runs(archive).join(counts, [*SHEET_KEY, "run_date"], "left").fillna(0)
    )
    return runs.select(*SHEET_KEY, "run_date", "opened", "closed", still_open)


def _numbered_runs(archive: ReportSet) -> DataFrame:
    run_window = Window.partitionBy(SHEET_KEY).orderBy("run_date")
    return archive.summary.filter(col("load_status") != FAILED).select(
        *SHEET_KEY,
        "run_date",
        row_number().over(run_window).alias("run_no"),
        lead("run_date").over(run_window).alias("next_run_date"),
    )
