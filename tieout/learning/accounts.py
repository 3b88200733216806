"""Account scoring: the likelihood that an account is an exception, or that it is a bill-to."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    lower,
    regexp_extract_all,
    substring,
    try_element_at,
    when,
)

from tieout.functions.blocks import has_bill_to_code
from tieout.functions.text import code, has_russian_letter
from tieout.learning.classifier import (
    report_model_metric,
    log2_bucket,
    trait,
    fit_predict_probabilities,
)
from tieout.operators.bill_to import with_normalized_tax_id
from tieout.operators.exceptions import keep_excepted_customers
from tieout.operators.links import is_self_link
from tieout.operators.master import filter_with_customer_number
from tieout.operators.scope import with_scope_flags
from tieout.operators.skew import SkewedSide, salted_join
from tieout.operators.verdicts import FINDING_LABELS
from tieout.plans.reconciliation import Reconciliation
from tieout.storage.scratch import materialize

ACCOUNT_KEY = ["customer", "folder"]


def score_exception_likelihood(reconciliation: Reconciliation) -> DataFrame:
    """Score each account by its similarity to those that analysts have listed as exceptions.

    Features are derived from the master data and from the verdicts before exceptions are applied.
    The accounts must include all master fields.
    """
    finding_features = [
        when(bool_or(col("verdict") == kind), kind) for kind in FINDING_LABELS
    ]
    outcome_features = [
        trait(name, bool_and(name))
        for name in ("roles_agree", "tax_agrees", "self_billed")
    ]
    grouped = reconciliation.tally(reconciliation.accounts).groupBy(ACCOUNT_KEY)
    verdicts = grouped.agg(
        array_compact(array(*finding_features, *outcome_features)).alias(
            "verdict_traits"
        )
    )
    excepted = keep_excepted_customers(
        reconciliation.accounts, reconciliation.exceptions
    ).select(*ACCOUNT_KEY, "effective_so")

    status_features = [trait(block, code(block)) for block in ("block1", "block2")]
    status_features.append(trait("in_scope", "in_scope"))
    examples = (
        with_scope_flags(
            filter_with_customer_number(reconciliation.accounts), reconciliation.rules
        )
        .join(verdicts, ACCOUNT_KEY)
        .join(excepted, ACCOUNT_KEY, "left")
    )
    features = concat(_master_features(), array(*status_features), "verdict_traits")
    return _score_accounts(
        examples, "is_excepted", col("effective_so").isNotNull(), features
    )


def score_bill_to_likelihood(records: DataFrame, links: DataFrame) -> DataFrame:
    """Score how likely each deduplicated record is to be a bill-to, without block code features.

    A high score without the bill-to code, or a low score with it, suggests a mislabeled record.
    """
    accounts = with_normalized_tax_id(filter_with_customer_number(records))
    company_key = ["tax_repaired", "folder"]
    company_sizes = accounts.groupBy(company_key).agg(count("*").alias("company_size"))
    is_self = is_self_link()
    outgoing = links.groupBy(ACCOUNT_KEY).agg(
        count_if(is_self).alias("own_roles"), count_if(~is_self).alias("links_out")
    )
    incoming = links.filter(~is_self).groupBy(
        col("partner").alias("customer"), "folder"
    )
    examples = (
        salted_join([SkewedSide(accounts, ["customer"]), company_sizes], company_key)
        .join(outgoing, ACCOUNT_KEY, "left")
        .join(incoming.agg(count("*").alias("links_in")), ACCOUNT_KEY, "left")
    )
    count_cols = ("company_size", "own_roles", "links_out", "links_in")
    features = concat(
        _master_features(),
        array(*(trait(name, log2_bucket(name)) for name in count_cols)),
    )
    return _score_accounts(examples, "is_bill_to", has_bill_to_code("block1"), features)


def holdout_auc(scores: DataFrame, label_col: str) -> float | None:
    """Return the ROC AUC on the holdout set, or None unless it contains both classes."""
    holdout = scores.filter("held_out").select(
        col(label_col).cast("double").alias("label"), "score"
    )
    if holdout.agg(F.min("label"), F.max("label")).first() != (0.0, 1.0):
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(holdout)


def _master_features() -> Column:
    """Build features from an account's master data, excluding its number and block codes."""
    code_features = [trait(name, code(name)) for name in ("cgrp", "grp4", "sdst", "a7")]
    format_features = [
        trait("tax_id_length", length("tax_id")),
        trait("has_search_term", col("search_term2") != ""),
        trait("name_has_digit", col("name").rlike("[0-9]")),
        trait("name_is_russian", has_russian_letter("name")),
    ]
    name_tokens = regexp_extract_all(lower("name"), lit(r"\p{L}+"), 0)
    return concat(array(*code_features, *format_features), name_tokens)


def _score_accounts(
    accounts: DataFrame, label_col: str, label_expr: Column, features: Column
) -> DataFrame:
    """Score all accounts, holding out a fifth (by last customer digit) to evaluate the model."""
    is_holdout = substring("customer", -1, 1).isin("0", "1")
    examples = accounts.withColumns({label_col: label_expr, "held_out": is_holdout})
    predictions = fit_predict_probabilities(examples, ACCOUNT_KEY, label_col, features)
    score = coalesce(try_element_at("probabilities", lit(True)), lit(0.0)).alias(
        "score"
    )
    scores = materialize(
        predictions.select("folder", "customer", label_col, "held_out", score)
    )
    report_model_metric(
        scores.sparkSession, label_col, "area_under_roc", holdout_auc(scores, label_col)
    )
    return scores
