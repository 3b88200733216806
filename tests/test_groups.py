"""Test that query plans treat the folder-to-group mapping as a table, regardless of its size."""

import pytest
from pyspark.sql.functions import lit

from tests.support import golden
from tests.support.sessions import explain_plan
from tests.support.tables import row_multiset, group_rows, write_tables
from tieout import settings
from tieout.errors import InputError
from tieout.groups import DEFAULT_GROUPS, OrgGroups
from tieout.operators.manifest import (
    build_folder_inventory,
    find_master_folders,
    readiness,
)
from tieout.plans.modes import Mode, RunRequest
from tieout.plans.reconciliation import build_grouped_links
from tieout.sources.tables import read_groups, read_table

PAIRS = {f"g{n}": [str(n), str(n + 2)] for n in range(1, 20_000, 4)}


def test_plan_size_does_not_grow_with_folder_count(spark, golden_dir):
    link_rows, files = (
        read_table(spark, golden_dir, n) for n in ("partner_links", "workbooks")
    )
    master_folders = find_master_folders(files, DEFAULT_GROUPS)

    def explain_plans(groups):
        decisions = RunRequest(Mode.SINGLE).decide(
            build_folder_inventory(files, groups, master_folders), ["delivery_id"]
        )
        return [
            explain_plan(df)
            for df in (build_grouped_links(link_rows, groups), decisions)
        ]

    many_groups = OrgGroups.of(PAIRS)
    for large_plan, small_plan in zip(
        explain_plans(many_groups), explain_plans(DEFAULT_GROUPS)
    ):
        assert len(large_plan.splitlines()) <= len(small_plan.splitlines())
        assert len(large_plan) < 1.1 * len(small_plan)
    assert row_multiset(
        build_grouped_links(link_rows, many_groups).groupBy("group_name").count()
    ) == row_multiset([("g3801", len(golden.LINKS))])
    readiness_counts = readiness(files, many_groups).groupBy("readiness").count()
    assert row_multiset(readiness_counts) == row_multiset(
        [("ready", 1), ("no_data", 4999)]
    )


@pytest.mark.parametrize("broadcast_rows", [100_000, 10], ids=["in memory", "stored"])
def test_ungrouped_folder_partitions_are_pruned(
    spark, golden_dir, tmp_path, broadcast_rows
):
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_ROWS.key, broadcast_rows)
    groups = read_groups(
        session, write_tables(tmp_path / "groups", org_groups=group_rows(**PAIRS))
    )
    link_rows = read_table(session, golden_dir, "partner_links")
    link_rows.write.partitionBy("folder").parquet(f"{tmp_path}/partner_links.parquet")
    # Write a deliberately invalid Parquet file, so that scanning this partition would fail.
    (ungrouped_dir := tmp_path / "partner_links.parquet/folder=other").mkdir()
    (ungrouped_dir / "part-9.parquet").write_text("cut off" * 100_000)

    partitioned_links = read_table(session, tmp_path, "partner_links")
    assert row_multiset(groups.restrict(partitioned_links)) == row_multiset(link_rows)
    assert build_grouped_links(partitioned_links, groups).count() == len(golden.LINKS)


def test_group_mapping_above_size_limits_is_validated_in_spark(large_spark):
    members = DEFAULT_GROUPS.table(large_spark)
    assert row_multiset(
        OrgGroups.from_table(members).repeat(large_spark.range(2)).drop("id")
    ) == row_multiset(members.union(members))
    with pytest.raises(InputError, match="only one group"):
        OrgGroups.from_table(members.withColumn("folder", lit("3801")))
