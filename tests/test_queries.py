"""Test every exact query against its reference SQL or brute-force implementation."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from tests.support.brute_force import NetworkModel, WorkbookModel
from tests.support.tables import row_multiset, group_rows, run_sql, write_tables
from tieout.queries import catalog
from tieout.queries.statements import build_statement, statement_files

QUERIES = catalog()
MODELS = {
    name: model
    for model in (WorkbookModel, NetworkModel)
    for name in QUERIES
    if hasattr(model, name)
}
EXACT_QUERIES = sorted(
    name for name in QUERIES if name in statement_files() or name in MODELS
)

# Batch queries that have their own salted joins or non-broadcast fallbacks.
LARGE_SCALE_QUERIES = [
    "bill_to_chain_ends",
    "bill_to_proposal",
    "changed_input_guard",
    "collapsed_findings",
    "dangling_links",
    "delivery_snapshot",
    "exception_usage",
    "finding_backlog",
    "finding_source_trace",
    "grouping_effect",
    "link_top_up_merge",
    "master_upsert",
    "org_sheet_routing",
    "orphan_trace",
    "out_of_scope_partners",
    "partner_tax_review",
    "reconcile_workbooks",
    "report_text_export",
    "run_plan",
    "swap_repair_effect",
    "tax_id_hotspots",
]
EMPTY_INPUT_QUERIES = [
    "billing_rings",
    "customer_networks",
    "delivery_run_log",
    "delivery_snapshot",
    "exception_handover",
    "finding_source_trace",
    "join_coverage",
    "link_correction_plan",
    "reconcile_each_org",
    "reconcile_pairs",
    "report_backfill",
    "report_text_export",
    "report_workbook_export",
    "stream_open_findings",
    "verdict_scorecard",
]
CASES = [
    *(("sample", name) for name in EXACT_QUERIES),
    *(("odd", name) for name in EXACT_QUERIES),
    *(("odd_as_if_large", name) for name in LARGE_SCALE_QUERIES),
    *(("empty", name) for name in EMPTY_INPUT_QUERIES),
]


@pytest.fixture(scope="module")
def setups(spark, large_spark, sample_dir, odd_dir, tmp_path_factory):
    groups = group_rows(north=["3801", "3803"])
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"), org_groups=groups)
    return {
        "sample": (spark, sample_dir),
        "odd": (spark, odd_dir),
        "odd_as_if_large": (large_spark, odd_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, setups):
    """Run the selected cases concurrently, since one query on small input leaves cores idle."""
    selected_cases = [
        (item.callspec.params["setup"], item.callspec.params["name"])
        for item in request.session.items
        if item.function is test_query_returns_the_expected_rows
    ]

    def run_query(setup, name):
        return QUERIES[name](*setups[setup]).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {case: pool.submit(run_query, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@cache
def built(model_cls, data_dir):
    return model_cls(data_dir)


@pytest.mark.parametrize(("setup", "name"), CASES)
def test_query_returns_the_expected_rows(results, setups, setup, name):
    actual = results[setup, name].result()
    _, data_dir = setups[setup]
    if name in MODELS:
        expected = getattr(built(MODELS[name], data_dir), name)
    else:
        expected = run_sql(build_statement(name), data_dir)
        assert actual.column_names == expected.column_names
    assert row_multiset(actual) == row_multiset(expected)
    assert actual.num_rows > 0 or setup == "empty"


def test_only_approximate_ml_and_recovery_queries_lack_an_exact_reference():
    inexact_queries = QUERIES.keys() - EXACT_QUERIES
    recovery_queries = {"damaged_workbook_recovery", "delivery_repair"}
    assert all(
        name.startswith(("approx_", "learn_"))
        for name in inexact_queries - recovery_queries
    )
