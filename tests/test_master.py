"""Test current master selection, swapped order block repair and customer deduplication."""

from tests.support.tables import arrow_table, row_multiset, day
from tieout.operators.master import (
    get_current_master,
    merge_deduplicated_records,
    deduplicate_master,
)
from tieout.sources.tables import read_table


def master_rows(spark, *rows):
    defaults = {"folder": "3801", "file_name": "a", "modified_at": day(1)}
    numbered_rows = [
        defaults | row | {"row_ord": row_ord} for row_ord, row in enumerate(rows)
    ]
    return spark.createDataFrame(arrow_table("master_rows", numbered_rows))


def test_current_master_uses_latest_file_and_breaks_ties_by_smallest_name(spark):
    df = master_rows(
        spark,
        {"kunnr": "1", "file_name": "A 31.03", "modified_at": day(1)},
        {"kunnr": "2", "file_name": "a 01.03", "modified_at": day(2)},
        {"kunnr": "3", "file_name": "B 01.03", "modified_at": day(2)},
        {"kunnr": "4", "folder": "3802"},
    )
    assert row_multiset(get_current_master(df).select("customer")) == row_multiset(
        [("3",), ("4",)]
    )


def test_block_columns_are_swapped_only_on_strict_majority(spark):
    df = master_rows(
        spark,
        {"folder": "swapped", "orblk_a": "M", "orblk_b": " m"},
        {"folder": "swapped", "orblk_a": "S", "orblk_b": "M"},
        {"folder": "tied", "orblk_a": "M"},
        {"folder": "tied", "orblk_b": "M"},
    )
    assert row_multiset(
        get_current_master(df).select("row_ord", "block1", "block2")
    ) == row_multiset([(0, " m", "M"), (1, "M", "S"), (2, "M", ""), (3, "", "M")])


def test_deduplication_keeps_first_row_including_blank_fields(spark):
    df = master_rows(
        spark,
        {"kunnr": "007", "cgrp": "A"},
        {"kunnr": "7.0", "cgrp": "B", "tax_number1": "77"},
    )
    (record,) = deduplicate_master(get_current_master(df)).collect()
    assert (record.customer, record.cgrp, record.tax_id, record.source_rows) == (
        "7",
        "A",
        "",
        2,
    )


def test_deduplication_prefers_lexicographically_smallest_russian_name(spark):
    candidates_by_expected_name = {
        "Beta": ["Zeta", " Beta", "alpha", ""],
        "Берёза": ["Alpha", "Яблоко", "Берёза"],
        "Ёж": ["Альфа", "Ёж"],
        "": [None, "  "],
    }
    rows = [
        {"kunnr": f"K{expected}", "name1": name}
        for expected, candidates in candidates_by_expected_name.items()
        for name in candidates
    ]
    records = deduplicate_master(get_current_master(master_rows(spark, *rows))).select(
        "customer", "name"
    )
    assert row_multiset(records) == row_multiset(
        (f"K{expected}", expected) for expected in candidates_by_expected_name
    )


def test_merging_deduplicated_subsets_matches_full_deduplication(spark, odd_dir):
    master = get_current_master(read_table(spark, odd_dir, "master_rows"))
    lower_df = deduplicate_master(master.filter("row_ord < 0"))
    upper_df = deduplicate_master(master.filter("row_ord >= 0"))
    assert row_multiset(
        merge_deduplicated_records(upper_df.union(lower_df).repartition(5))
    ) == row_multiset(deduplicate_master(master))
