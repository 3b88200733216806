"""Tests for secret detection. All credentials in this file are fake and grant no access."""

import hashlib
import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from tests.llm.corpora import documents, random_text
from tieout.errors import InputError
from tieout.llm import queries
from tieout.llm.secrets.candidates import (
    PREFILTER_PATTERN,
    Finding,
    find_base_spans,
    find_candidate_spans,
)
from tieout.llm.secrets.network import CharacterNetwork, sigmoid
from tieout.llm.secrets.seeding import generate_synthetic_findings
from tieout.llm.secrets.training import (
    fit_platt_scaling,
    find_recall_threshold,
    train_secret_model,
)

FAKE_API_KEY = "Zq8vT2mXw9Lk4RbN7cYp1HsD6fGj3AeU"
FRAGMENTS = [*"=: \n\"'é😀Kſ", "token", "PassWord", "api_key", "toKen"]
FRAGMENTS += ["AKIA", "A1" * 8, "abcdef" * 2]


def find_secrets_reference(text: str, group: int = 1) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 6),
        ("access", r"(AKIA[A-Z0-9]+)", 20),
        ("hex", r"([0-9a-f]+)", 24),
    ]
    matches = sorted(
        (match.start(group), rank, match.end(group), kind)
        for rank, (kind, pattern, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    )
    return [(kind, start, end) for start, _, end, kind in matches]


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark,
        [(n, random_text(n, 60)) for n in range(200)] + corpora.duplicate_id_rows(),
    )


@pytest.fixture(scope="module")
def model(corpus):
    return queries.train_seeded_secret_model(corpus)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_and_pass_prefilter(text):
    assert find_base_spans(text) == find_secrets_reference(text)
    assert re.search(PREFILTER_PATTERN, text) or not (
        find_base_spans(text) or find_candidate_spans(text)
    )


def test_gradients_match_finite_differences():
    network = CharacterNetwork.untrained(dtype=np.float64)
    labels = np.array([1.0, 0.0])
    findings = [Finding("key = ", FAKE_API_KEY, "\n"), Finding("", "ñaaaaaaaaa1", "")]

    def compute_loss() -> float:
        logits = network.logits(findings)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for weights, gradient in zip(network.weights, network.gradients(findings, labels)):
        step = 1e-7 * np.random.default_rng(1).normal(size=weights.shape)
        initial_loss = compute_loss()
        weights += step
        assert compute_loss() - initial_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
        weights -= step
    assert network.logits(findings)[1] == pytest.approx(network.logits(findings[1:])[0])


def test_calibration_recovers_known_curve_and_threshold_meets_recall():
    logits = np.linspace(-8, 8, 161)
    secret_counts = 10_000 * sigmoid(0.5 * logits - 1)
    assert fit_platt_scaling(
        logits, secret_counts, 10_000 - secret_counts
    ) == pytest.approx((0.5, -1), abs=0.01)
    recall = (
        secret_counts[
            logits >= find_recall_threshold(logits, secret_counts, 0.95)
        ].sum()
        / secret_counts.sum()
    )
    assert 0.95 < recall < 0.955
    assert (
        find_recall_threshold(np.array([-3.0, -1, 2]), np.array([0, 1, 9]), 0.99) == -1
    )


def test_model_meets_recall_precision_and_calibration_targets_on_holdout(corpus, model):
    holdout = generate_synthetic_findings(corpus, n_seeds=4000, seed=1).collect()
    text_spans = [
        (a + value + b, len(a), len(a + value)) for a, value, b, *_ in holdout
    ]
    probabilities = model.probabilities(text_spans)
    labels = np.array([row.is_secret for row in holdout])
    predictions = probabilities >= model.threshold
    assert model.recall >= 0.98
    assert predictions[labels].mean() >= 0.98 and labels[predictions].mean() >= 0.97
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.01)


def test_non_candidate_secrets_count_as_false_negatives():
    logits = np.array([-1.0, 1.0])
    secret_counts = np.array([100, 9900])
    assert find_recall_threshold(logits, secret_counts, 0.98) == 1
    assert find_recall_threshold(logits, secret_counts, 0.98, n_unseen=150) == -1


def test_training_requires_both_classes(corpus):
    with pytest.raises(InputError):
        train_secret_model(
            generate_synthetic_findings(corpus, n_seeds=50).filter("is_secret")
        )
