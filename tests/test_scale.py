"""Tests for skew handling and scalability optimizations, exercised on small input."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    desc,
    lit,
    repeat,
    row_number,
    spark_partition_id,
    when,
)

from tests.support.sessions import large_scale_session, explain_plan
from tests.support.tables import row_multiset, day, group_rows, write_tables
from tieout import settings
from tieout.groups import DEFAULT_GROUPS
from tieout.operators.bill_to import STATUSES, Candidates, build_bill_to_pool
from tieout.operators.numbering import number_rows, with_preceding_sum
from tieout.operators.skew import SkewedSide, salted_join, broadcast_if_small
from tieout.plans.reconciliation import Reconciliation, build_grouped_links
from tieout.queries import catalog
from tieout.rules import MASTER_VALUES
from tieout.sources.tables import read_table
from tieout.storage.scratch import checkpoint

HOT_KEY = 0


@pytest.fixture
def salting_spark(spark):
    session = large_scale_session(spark)
    session.conf.set(settings.ROWS_PER_TASK.key, "100")
    return session


def make_skewed_df(spark, n_rows, id_column, partitions=None):
    """Build a DataFrame where a third of the rows share the hot key and the rest have unique keys."""
    key = when(col("id") % 3 == 0, HOT_KEY).otherwise(col("id"))
    return spark.range(0, n_rows, 1, partitions).select(
        key.alias("key"), col("id").alias(id_column)
    )


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def make_single_company(
    data_dir, ship_tos, bill_tos=(), get_partners=lambda customer: [customer]
):
    """Write synthetic accounts sharing one tax ID. Each ship-to has the same partners in every role."""
    file_metadata = {"folder": "A", "file_name": "extract.xlsx", "modified_at": day(1)}
    blocks = dict.fromkeys(ship_tos, "") | dict.fromkeys(bill_tos, "M")
    master = [
        dict(
            file_metadata,
            row_ord=n,
            kunnr=str(n),
            name1="Shop",
            tax_number1="7",
            orblk_a=block,
        )
        for n, block in blocks.items()
    ]
    links = [
        dict(file_metadata, link_role=role, kunnr=str(customer), ktonr=str(partner))
        for customer in ship_tos
        for partner in get_partners(customer)
        for role in ("BP", "PY", "ZY")
    ]
    groups = group_rows(g=["A"])
    return write_tables(
        data_dir, master_rows=master, partner_links=links, org_groups=groups
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("first_known", [HOT_KEY, HOT_KEY + 1])
def test_salted_join_matches_plain_join(salting_spark, how, first_known):
    skewed_df = make_skewed_df(salting_spark, 3000, "row")
    lookup_df = salting_spark.range(first_known, 1000).select(
        col("id").alias("key"), "id"
    )
    joined = salted_join([SkewedSide(skewed_df, ["row"]), lookup_df], ["key"], how)
    assert "_salt_0" in explain_plan(joined)
    assert row_multiset(joined) == row_multiset(skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("partitions", [2, 4, 6, 8, 16])
def test_hot_key_on_right_side_of_left_join_is_spread_across_tasks(
    salting_spark, partitions
):
    keys_df = salting_spark.range(4000).toDF("key")
    skewed_df = make_skewed_df(salting_spark, 3000, "row", partitions)
    joined = salted_join([keys_df, SkewedSide(skewed_df, ["row"])], ["key"], "left")
    assert row_multiset(joined) == row_multiset(keys_df.join(skewed_df, "key", "left"))
    assert largest_task_share(joined.filter(col("row") % 3 == 0)) < 0.5
    assert largest_task_share(checkpoint(joined).filter(col("key") == HOT_KEY)) < 0.3


def test_copartitioned_sides_shuffle_once_and_join_int_with_bigint_keys(salting_spark):
    skewed_df = make_skewed_df(salting_spark, 3000, "row")
    lookup_df = salting_spark.range(1000).select(
        col("id").cast("int").alias("key"), "id"
    )
    joined = salted_join([SkewedSide(skewed_df, ["row"]), lookup_df], ["key"])
    assert "hashpartitioning" not in explain_plan(joined)
    assert row_multiset(joined) == row_multiset(skewed_df.join(lookup_df, "key"))


def test_many_to_many_join_is_balanced_even_when_both_sides_are_small(salting_spark):
    left = make_skewed_df(salting_spark, 240, "a")
    right = make_skewed_df(salting_spark, 240, "b")
    joined = salted_join([SkewedSide(left, ["a"]), SkewedSide(right, ["b"])], ["key"])
    assert row_multiset(joined) == row_multiset(left.join(right, "key"))
    assert (
        largest_task_share(joined) < 0.3 < largest_task_share(left.join(right, "key"))
    )


def test_hot_tax_id_pairs_are_balanced_with_default_settings(spark, tmp_path):
    reconciliation = Reconciliation.read(
        spark, make_single_company(tmp_path, range(2000), range(2000, 4000))
    )
    pairs = Candidates.of(reconciliation.pool, reconciliation.accounts).match(
        reconciliation.ship_tos
    )
    assert largest_task_share(pairs) <= 0.5
    n_lines = 2000 * 2000
    totals = pairs.agg(count("*"), F.max("line_no"), F.sum("line_no")).first()
    assert totals == (n_lines, n_lines, n_lines * (n_lines + 1) // 2)


def test_hot_customer_combinations_are_balanced_with_default_settings(spark, tmp_path):
    reconciliation = Reconciliation.read(
        spark, make_single_company(tmp_path, [0], [], lambda _: range(200))
    )
    combinations = reconciliation.attach(reconciliation.customers, described=[])
    assert largest_task_share(combinations) <= 0.5
    assert combinations.count() == 200**3


def test_partner_lookup_uses_one_join_for_all_roles(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    reconciliation = Reconciliation.read(
        session, make_single_company(tmp_path, range(5), [9], lambda _: [9])
    )
    enriched = reconciliation.attach(reconciliation.customers).select(
        "customer", "bp_name", "py_name", "zy_name"
    )
    assert len(re.findall(r"Join \[partner#", explain_plan(enriched))) == 1
    linked_rows = [(str(n), "Shop", "Shop", "Shop") for n in range(5)]
    assert row_multiset(enriched) == row_multiset([*linked_rows, ("9", "", "", "")])


def test_counts_eight_billion_combinations_without_materializing_them(spark, tmp_path):
    data_dir = make_single_company(tmp_path, [0], range(1, 1000), lambda _: range(2000))
    # A combination is clean if all roles point to the customer itself or to the same one of the 999 bill-tos.
    n = 2000**3
    assert row_multiset(catalog()["stage_funnel"](spark, data_dir)) == row_multiset(
        [("A", 1000, 1000, 1000, n + 999, n + 999, n - 1000 + 999, n)]
    )
    collapsed = catalog()["collapsed_findings"](spark, data_dir).filter("bp = '0'")
    assert row_multiset(collapsed.select("py", "zy", "findings")) == row_multiset(
        [("0", "1", 2000**2 - 1)]
    )


def test_empty_salt_bucket_does_not_produce_unmatched_rows(salting_spark):
    keys_df = salting_spark.range(5).toDF("key")
    skewed_df = make_skewed_df(salting_spark, 3000, "row").withColumn("same", lit(1))
    joined = salted_join([keys_df, SkewedSide(skewed_df, ["same"])], ["key"], "left")
    assert row_multiset(joined) == row_multiset(keys_df.join(skewed_df, "key", "left"))


def test_broadcast_respects_row_and_byte_limits(spark):
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_ROWS.key, "10")
    session.conf.set(settings.BROADCAST_BYTES.key, "1000")
    assert broadcast_if_small(session.range(10)).count() == 10
    assert broadcast_if_small(session.range(11)) is None
    assert broadcast_if_small(session.range(1).select(repeat(lit("x"), 2000))) is None


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_number_rows_distributes_large_group_across_tasks(
    salting_spark, broadcast_rows
):
    salting_spark.conf.set(settings.BROADCAST_ROWS.key, broadcast_rows)
    df = make_skewed_df(salting_spark, 3000, "row").withColumn("key", col("key") % 2)
    numbered = number_rows(df, ["key"], [desc("row")], "number")

    window_row_number = row_number().over(
        Window.partitionBy("key").orderBy(desc("row"))
    )
    assert (
        numbered.collect()
        == df.withColumn("n", window_row_number).orderBy("key", "n").collect()
    )
    assert largest_task_share(numbered.checkpoint()) < 0.2


def test_distributed_running_total_matches_window_sum(salting_spark):
    df = make_skewed_df(salting_spark, 3000, "row").withColumn("key", col("key") % 2)
    window_sum = F.sum("row").over(Window.partitionBy("key").orderBy("row")) - col(
        "row"
    )
    running_totals = with_preceding_sum(df, ["key"], ["row"], "row", "earlier")
    assert row_multiset(running_totals) == row_multiset(df.select("*", window_sum))


def test_distributed_candidate_ranking_matches_window_row_number(salting_spark):
    def make_accounts(n_rows, prefix, block1):
        return make_skewed_df(salting_spark, n_rows, "row").selectExpr(
            "string(row % 2) AS folder",
            "'' AS so",
            f"concat('{prefix}', row) AS customer",
            "'' AS name",
            "concat(key, if(row % 5 = 0, '.0', '')) AS tax_id",
            "'' AS cgrp",
            f"'{block1}' AS block1",
            "elt(int(row % 4) + 1, 'M', 'S', '', 'M') AS block2",
        )

    ship_tos = make_accounts(90, "s", "")
    bill_tos = make_accounts(300, "b", "M")
    candidates = Candidates.of(build_bill_to_pool(bill_tos), ship_tos.union(bill_tos))
    hot_key_candidates = candidates.ranked.filter(
        f"tax_repaired = '{HOT_KEY}' AND folder = '0'"
    )
    assert hot_key_candidates.select("stretch").distinct().count() > 1

    status_rank = array_position(lit(list(STATUSES)), col("bp_status"))
    window = Window.partitionBy("folder").orderBy(
        "tax_id", "customer", status_rank, "bp_customer"
    )
    lines = (
        candidates.match(ship_tos)
        .select("line_no", row_number().over(window))
        .collect()
    )
    assert len(lines) == 2 * 15 * 50 + 60
    assert all(line_no == expected for line_no, expected in lines)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    links = build_grouped_links(
        read_table(spark, sample_dir, "partner_links"), DEFAULT_GROUPS
    )
    links_plan = explain_plan(links, "formatted")
    assert re.search(r"PushedFilters: .*In\(folder, ", links_plan)
    assert (
        "ReadSchema: struct<kunnr:string,ktonr:string,folder:string,link_role:string>"
        in links_plan
    )
    master_plan = explain_plan(
        catalog()["master_conform"](spark, sample_dir), "formatted"
    )
    assert re.search(r"PushedFilters: .*In\(file_name, ", master_plan)
    assert "file_bytes" not in explain_plan(
        catalog()["group_readiness"](spark, sample_dir)
    )


@pytest.mark.parametrize("name", ["unmatched_samples", "top_problem_partners"])
def test_top_n_queries_apply_limit_before_shuffle(spark, sample_dir, name):
    plan = explain_plan(catalog()[name](spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoop", plan)


def test_codegen_methods_stay_within_jit_size_limit(spark, golden_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    reconciliation = Reconciliation.read(session, golden_dir, MASTER_VALUES)
    query_names = ["identifier_repair", "master_survivorship", "distinct_links"]
    cleaning_dfs = [catalog()[name](session, golden_dir) for name in query_names]
    for df in (*cleaning_dfs, reconciliation.checks, reconciliation.mismatch_report()):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", explain_plan(df, "codegen")
        )
        assert max(map(int, method_sizes)) <= 8000
