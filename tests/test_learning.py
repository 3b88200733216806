"""Test that the models perform well on the holdout set without label leakage."""

import pytest
from pyspark.sql.functions import array, col, count, when

from tests.support.brute_force import run_reference_query
from tests.support.tables import row_multiset
from tieout.learning.accounts import score_bill_to_likelihood, holdout_auc
from tieout.learning.classifier import fit_predict_probabilities
from tieout.learning.columns import holdout_accuracy
from tieout.notices import notices_beside
from tieout.plans.totals import StageMetrics
from tieout.queries import links, master, models


def test_exception_model_meets_auc_threshold(spark, samples):
    scores = models.learn_exception_likelihood(spark, str(samples / "sf0.1"))
    assert holdout_auc(scores, "is_excepted") >= 0.75


def test_bill_to_model_meets_auc_threshold_and_saves_metric(
    spark, sample_dir, tmp_path
):
    with notices_beside(tmp_path):
        auc = holdout_auc(models.learn_bill_to_marker(spark, sample_dir), "is_bill_to")
    (saved_metric,) = spark.read.parquet(f"{tmp_path}/notices/*").collect()
    assert tuple(saved_metric) == ("is_bill_to", "area_under_roc", pytest.approx(auc))
    assert auc >= 0.85


def test_column_classifier_meets_accuracy_threshold(spark, samples):
    assert (
        holdout_accuracy(models.learn_column_fields(spark, str(samples / "sf0.1")))
        >= 0.85
    )


def test_labels_and_scores_every_customer_in_edge_case_data(spark, odd_dir):
    non_excepted = {
        (row["folder"], row["customer"])
        for row in run_reference_query("exception_filter", odd_dir)
    }
    accounts = {
        (row["folder"], row["customer"])
        for row in run_reference_query("partner_combinations", odd_dir)
    }
    scores = models.learn_exception_likelihood(spark, odd_dir)
    assert row_multiset(
        scores.filter("score BETWEEN 0 AND 1").drop("score")
    ) == row_multiset(
        (*key, key not in non_excepted, key[1][-1] in "01")
        for key in accounts
        if key[1]
    )


def test_labels_every_master_sheet_column_in_edge_case_data(spark, odd_dir):
    sheets = run_reference_query("ingest_rejects", odd_dir)
    non_empty_sheet_ids = {
        row["sheet_id"] for row in sheets if row["kind"] == "Base" and row["rows_read"]
    }
    columns = run_reference_query("header_labels", odd_dir)
    labels = {(row["sheet_id"], row["column_no"]): "other" for row in columns}
    for row in run_reference_query("block_layout", odd_dir):
        for column_no in (row["first_column"], row["second_column"]):
            labels[row["sheet_id"], column_no] = "block"
    for row in run_reference_query("header_mapping", odd_dir):
        labels[row["sheet_id"], row["column_no"]] = row["field_name"]

    predictions = (
        models.learn_column_fields(spark, odd_dir).dropna().drop("predicted_field")
    )
    assert row_multiset(predictions) == row_multiset(
        (sheet_id, column_no, label, sheet_id % 5 == 0)
        for (sheet_id, column_no), label in labels.items()
        if column_no and sheet_id in non_empty_sheet_ids
    )


def test_holdout_labels_do_not_leak_into_scores(spark, odd_dir):
    records = master.master_survivorship(spark, odd_dir)
    all_links = links.distinct_links(spark, odd_dir)
    is_held_out = col("customer").rlike("[01]$")
    relabelled = records.withColumn(
        "block1", when(is_held_out, "M").otherwise(col("block1"))
    )
    before, after = (
        score_bill_to_likelihood(df, all_links) for df in (records, relabelled)
    )
    assert row_multiset(before.drop("is_bill_to")) == row_multiset(
        after.drop("is_bill_to")
    )


@pytest.mark.parametrize(("is_held_out", "learnt"), [(False, {"a": 1.0}), (True, {})])
def test_probabilities_are_constant_with_fewer_than_two_training_classes(
    spark, is_held_out, learnt
):
    rows = [("x", "a", is_held_out), ("y", "b", True)]
    examples = spark.createDataFrame(
        rows, "word string, label string, held_out boolean"
    )
    scored = fit_predict_probabilities(
        examples, ["word"], "label", array("word")
    ).collect()
    assert [row.probabilities for row in scored] == [learnt, learnt]


def observe_row_counts(spark):
    metrics = StageMetrics()
    metrics.counting(spark.range(3), raw_rows=count("*")).collect()
    assert metrics.report() == {"raw_rows": 3}


def test_binary_classifier_scores_in_session_with_observed_metrics(spark):
    observe_row_counts(spark)
    rows = [("x", True, False), ("y", False, False)]
    examples = spark.createDataFrame(
        rows, "word string, label boolean, held_out boolean"
    )
    scored = fit_predict_probabilities(
        examples, ["word"], "label", array("word")
    ).collect()
    assert [row.probabilities[row.label] > 0.5 for row in scored] == [True, True]


def test_bill_to_model_scores_in_session_with_observed_metrics(spark, golden_dir):
    observe_row_counts(spark)
    scores = models.learn_bill_to_marker(spark, golden_dir).collect()
    accounts = [
        row
        for row in run_reference_query("master_survivorship", golden_dir)
        if row["customer"]
    ]
    assert len(scores) == len(accounts) and all(0 < row.score < 1 for row in scores)


def test_auc_counts_ties_as_half(spark):
    rows = [
        (True, True, 0.9),
        (True, True, 0.5),
        (True, False, 0.5),
        (True, False, 0.1),
    ]
    scores = spark.createDataFrame(
        [*rows, (False, True, 0.0)], ["held_out", "label", "score"]
    )
    assert holdout_auc(scores, "label") == pytest.approx(0.875)
    assert holdout_auc(scores.filter("label"), "label") is None
