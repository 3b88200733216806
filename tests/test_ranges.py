"""Test range-partitioned joins and row numbering. All accounts are synthetic."""

from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, lit, row_number

from tests.support import golden
from tests.support.sessions import large_scale_session, explain_plan
from tests.support.tables import row_multiset
from tieout import settings
from tieout.jobs.backfill import backfill
from tieout.operators import reports
from tieout.operators.ranges import (
    RANGE_ID_COLUMN,
    Ranges,
    with_group_row_number,
    with_range_row_number,
)
from tieout.operators.skew import HotKeys
from tieout.sinks.reports import GroupReports
from tieout.sources.tables import ExtractTables
from tieout.storage.scratch import materialize


@pytest.fixture
def ranging_spark(spark):
    session = large_scale_session(spark)
    session.conf.set(settings.ROWS_PER_TASK.key, "100")
    return session


def accounts(spark, n_rows):
    customer_expr = (
        "if(id = 0, NULL, concat(elt(int(id % 3) + 1, '', 'Ё', '😀'), id)) AS customer"
    )
    return spark.range(n_rows).selectExpr(
        "string(id % 2) AS folder", customer_expr, "id % 5 AS rank"
    )


@pytest.mark.parametrize("n_rows", [0, 1, 3000])
def test_range_partitioned_numbering_matches_window_row_number(ranging_spark, n_rows):
    df = accounts(ranging_spark, n_rows)
    partitioned_df = Ranges.of(df, ["folder", "customer"]).deal(df)
    range_numbered_df = materialize(
        with_range_row_number(partitioned_df, ["folder", "rank"], ["customer"])
    )
    numbered_df = with_group_row_number(
        range_numbered_df, ["folder"], "rank", "number"
    ).select(*df.columns, "number")
    expected_row_number = row_number().over(
        Window.partitionBy("folder").orderBy("rank", "customer")
    )
    assert row_multiset(numbered_df) == row_multiset(
        df.select("*", expected_row_number)
    )
    assert (
        range_numbered_df.groupBy(RANGE_ID_COLUMN)
        .count()
        .filter("count > 200")
        .isEmpty()
    )


def test_copartitioned_tables_are_joined_and_numbered_without_extra_shuffle(
    ranging_spark,
):
    df = accounts(ranging_spark, 3000)
    join_keys = ["folder", "customer"]
    ranges = Ranges.of(df, join_keys)
    joined_df = ranges.deal(df).join(
        ranges.deal(df.select(join_keys)), [*join_keys, RANGE_ID_COLUMN]
    )
    range_numbered_df = with_range_row_number(
        joined_df, ["folder", "rank"], ["customer"]
    )
    assert explain_plan(range_numbered_df).count("Exchange") == 2
    assert range_numbered_df.count() == 2999


def test_single_table_hot_key_detection_matches_separate_join_sides(ranging_spark):
    df = ranging_spark.range(60).selectExpr(
        "if(id < 40, 0, id) AS key", "id % 2 = 0 AS is_even"
    )
    side_filters = [col("is_even"), lit(True)]
    expected = HotKeys.find(
        [df.filter(condition) for condition in side_filters], ["key"]
    )
    assert row_multiset(
        HotKeys.find_among(df, side_filters, ["key"]).slices
    ) == row_multiset(expected.slices)
    assert row_multiset(expected.slices) == row_multiset([(0, 2, 4, 0)])


def test_backfill_numbers_report_lines_without_global_sort(
    ranging_spark, golden_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        reports, "number_rows", lambda *_: pytest.fail("Findings were shuffled")
    )
    run_dates = [date(2025, 3, 24), date(2025, 3, 31)]
    backfill(ExtractTables(ranging_spark, golden_dir), tmp_path, run_dates)
    for run_date in run_dates:
        lines = GroupReports(ranging_spark, tmp_path, run_date).read().lines()
        assert row_multiset(lines.drop("group_name")) == row_multiset(
            golden.REPORT_LINES
        )
