"""Test that approximate results stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations
from math import ceil

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support.brute_force import repair, run_reference_query
from tests.support.tables import read_rows
from tieout.analysis.estimates import find_heavy_hitter_partners, estimate_org_overlap
from tieout.functions.text import NULL_MARKERS
from tieout.queries import estimates


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, samples, odd_dir):
    return str(samples / "sf0.1") if request.param == "sample" else odd_dir


def test_approx_distinct_counts_per_file(spark, data_dir):
    repaired = {
        row["row_ord"]: row
        for row in run_reference_query("identifier_repair", data_dir)
    }
    values_by_file = defaultdict(list)
    for row in read_rows(data_dir, "master_rows"):
        ids = repaired[row["row_ord"]]
        name = row["name1"] or ""
        values_by_file[row["folder"], row["file_name"], row["modified_at"]].append(
            (
                ids["customer"],
                ids["tax_repaired"],
                "" if name in NULL_MARKERS else name.strip(),
            )
        )

    profile = estimates.approx_extract_profile(spark, data_dir).toArrow().to_pylist()
    assert len(profile) == len(values_by_file)
    for folder, file_name, modified_at, file_rows, *approx_counts in map(
        dict.values, profile
    ):
        rows = values_by_file[folder, file_name, modified_at]
        assert file_rows == len(rows)
        exact_counts = [len(set(column) - {""}) for column in zip(*rows)]
        assert approx_counts == pytest.approx(exact_counts, rel=0.03, abs=1)


def test_approx_heavy_hitter_partners(spark, data_dir):
    links = [
        row for row in run_reference_query("keyed_links", data_dir) if row["is_valid"]
    ]
    exact_counts = Counter((row["link_role"], row["partner"]) for row in links)
    role_totals = Counter(row["link_role"] for row in links)

    actual = estimates.approx_heavy_partners(spark, data_dir).collect()
    heavy_hitters = {
        key
        for key, count in exact_counts.items()
        if count >= 0.005 * role_totals[key[0]]
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in actual}
    for role, partner, role_rows, approx_rows in actual:
        assert role_rows == role_totals[role]
        assert exact_counts[role, partner] >= 0.0025 * role_rows
        assert abs(approx_rows - exact_counts[role, partner]) <= ceil(0.001 * role_rows)


def test_approx_company_size_quantiles(spark, data_dir):
    companies = defaultdict(Counter)
    for row in run_reference_query("master_survivorship", data_dir):
        if tax_id := repair(row["tax_id"]):
            companies[row["folder"]][tax_id] += 1

    actual = estimates.approx_company_sizes(spark, data_dir).collect()
    assert len(actual) == 4 * len(companies)
    for folder, per_mille, count, size in actual:
        sizes = sorted(companies[folder].values())
        assert count == len(sizes)
        ranks = range(bisect_left(sizes, size) + 1, bisect_right(sizes, size) + 1)
        assert any(
            abs(rank - count * per_mille / 1000) <= 0.0005 * count + 1 for rank in ranks
        )


def test_approx_pairwise_folder_overlap(spark, data_dir):
    customers = defaultdict(set)
    for row in run_reference_query("master_conform", data_dir):
        if row["customer"]:
            customers[row["folder"]].add(row["customer"])

    actual = estimates.approx_org_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == list(combinations(sorted(customers), 2))
    for left, right, *approx_sizes in actual:
        exact_sizes = [
            len(customers[left] | customers[right]),
            len(customers[left] & customers[right]),
        ]
        assert approx_sizes == pytest.approx(exact_sizes, abs=0.01 * exact_sizes[0])


def test_error_bounds_hold_for_saturated_sketches(spark):
    n_rows, row_id = 1_000_000, col("id")
    master = spark.range(n_rows).select(
        when(row_id < 600_000, "a").otherwise("b").alias("folder"),
        (row_id % 800_000).cast("string").alias("customer"),
    )
    assert estimate_org_overlap(master).first()[2:] == pytest.approx(
        (800_000, 200_000), abs=8_000
    )

    partner = when(row_id % 200 == 0, "heavy").when(row_id % 401 == 1, "light")
    links = spark.range(n_rows).select(
        lit("BP").alias("link_role"),
        lit("1").alias("customer"),
        partner.otherwise(row_id.cast("string")).alias("partner"),
    )
    (heavy_hitter,) = find_heavy_hitter_partners(links).collect()
    assert (heavy_hitter.partner, heavy_hitter.approx_rows) == (
        "heavy",
        pytest.approx(5_000, abs=n_rows / 1000),
    )
