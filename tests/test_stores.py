"""Tests for merging extracts into stored tables, including out-of-order, repeated and failed merges."""

import pytest
from pyspark.sql.functions import col, lit, raise_error

from tests.support.tables import row_multiset, day, run_sql
from tieout.jobs.stores import ExceptionStore, LinkStore, MasterStore
from tieout.operators.exceptions import merge_exceptions
from tieout.operators.master import summarize_master_files
from tieout.queries.statements import build_statement
from tieout.sources.tables import ExtractTables


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return ExtractTables(spark, odd_dir)


def with_failing_column(df, column):
    """Return a DataFrame that fails the job when `column` is evaluated."""
    return df.withColumn(column, raise_error(lit("stopped on purpose")).cast("string"))


def test_master_merge_is_order_independent_and_idempotent(
    spark, tables, odd_dir, tmp_path
):
    store = MasterStore(spark, tmp_path)
    master_rows = tables.master_rows
    latest_files = summarize_master_files(master_rows).filter("recency = 1")
    store.merge(master_rows, latest_files)
    before = row_multiset(store.read())
    with pytest.raises(Exception, match="stopped on purpose"):
        store.merge(with_failing_column(master_rows, "name1"))
    assert row_multiset(store.read()) == before

    store.merge(master_rows, summarize_master_files(master_rows).filter("recency > 1"))
    store.merge(master_rows, latest_files)
    assert row_multiset(store.read()) == row_multiset(
        run_sql(build_statement("master_upsert"), odd_dir)
    )


def test_merge_rewrites_only_folders_in_its_input(spark, tables, odd_dir, tmp_path):
    store = MasterStore(spark, tmp_path)
    store.merge(tables.master_rows)
    store.merge(tables.master_rows.filter("folder = '3801'"))
    (rewritten_path,) = tmp_path.glob("commit=00000002-*/table=customers")
    assert row_multiset(
        spark.read.parquet(str(rewritten_path)).select("folder").distinct()
    ) == row_multiset([("3801",)])
    assert row_multiset(store.read()) == row_multiset(
        run_sql(build_statement("master_upsert"), odd_dir)
    )


def test_failed_exception_merge_leaves_store_unchanged(spark, tables, tmp_path):
    store = ExceptionStore(spark, tmp_path)
    exceptions = merge_exceptions(tables.exception_rows)
    store.merge(exceptions)
    with pytest.raises(Exception, match="stopped on purpose"):
        store.merge(with_failing_column(exceptions, "comment_om"))
    assert row_multiset(store.read().select(exceptions.columns)) == row_multiset(
        exceptions
    )


def test_link_load_is_atomic_and_idempotent(
    spark, tables, odd_dir, tmp_path, monkeypatch
):
    store = LinkStore(spark, tmp_path)
    link_rows = tables.link_rows
    store.load(link_rows.filter(col("modified_at") < day(15)))
    before = row_multiset(store.links())

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "_record", interrupt)
        store.load(link_rows)
    assert row_multiset(store.links()) == before

    for _ in range(2):
        store.load(link_rows)
        assert row_multiset(store.links()) == row_multiset(
            run_sql(build_statement("distinct_links"), odd_dir)
        )
        assert row_multiset(store.load_record()) == row_multiset(
            run_sql(build_statement("link_top_up_merge"), odd_dir)
        )
