"""Train and calibrate the secret classifier, and select a threshold that meets a recall target."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, pmod, xxhash64

from tieout.errors import InputError
from tieout.llm.secrets.candidates import Finding, extract_findings
from tieout.llm.secrets.network import CharacterNetwork, sigmoid

# Holdout logits are aggregated into a histogram so that calibration scales to any holdout size.
BINS_PER_LOGIT, MAX_LOGIT = 50, 40
HOLDOUT_MODULUS = 3
# z-score for a one-sided 95% confidence bound.
CONFIDENCE_Z = 1.645


@dataclass(frozen=True)
class Training:
    """Training settings. The threshold must achieve `min_recall` with 95% confidence.

    The network is trained on at most `max_examples` findings. Calibration and threshold selection
    use the entire holdout set, which is one third of the data.
    """

    min_recall: float = 0.98
    max_examples: int = 20_000
    n_steps: int = 500
    seed: int = 0


@dataclass(frozen=True)
class SecretModel:
    """A calibrated classifier. `recall` and `precision` are measured on the holdout set."""

    network: CharacterNetwork
    slope: float
    intercept: float
    threshold: float
    recall: float
    precision: float

    def probabilities(self, text_spans: list[tuple[str, int, int]]) -> np.ndarray:
        """Return the calibrated probability that each `(text, start, end)` span is a secret."""
        return sigmoid(
            self.slope * _predict_logits(self.network, text_spans) + self.intercept
        )


def train_secret_model(
    labelled_df: DataFrame, config: Training = Training()
) -> SecretModel:
    """Train a model on findings with the columns `before`, `value`, `after` and `is_secret`.

    Null context is treated as empty, and rows without a value or label are dropped. The
    train/holdout split hashes `value`, so no value appears in both sets. Each set must contain both
    classes. If the optional `is_candidate` column is false for a secret, a scan would never pass it
    to the network, so it counts as a false negative.
    """
    text_cols = [coalesce(name, lit("")).alias(name) for name in Finding._fields]
    is_candidate = (
        col("is_candidate") if "is_candidate" in labelled_df.columns else lit(True)
    )
    labelled_df = labelled_df.select(
        *text_cols, "is_secret", is_candidate.alias("is_candidate")
    )
    labelled_df = (
        labelled_df.fillna(True, ["is_candidate"]).dropna().filter(col("value") != "")
    )
    is_holdout = pmod(xxhash64("value"), lit(HOLDOUT_MODULUS)) == 0
    n_unseen = labelled_df.filter(
        is_holdout & col("is_secret") & ~col("is_candidate")
    ).count()
    labelled_df = labelled_df.filter("is_candidate").drop("is_candidate")
    shuffled_df = labelled_df.filter(~is_holdout).orderBy(
        xxhash64(*labelled_df.columns)
    )
    sample = shuffled_df.limit(config.max_examples).toArrow()
    pieces_by_row = [list(extract_findings(*span)) for span in _to_text_spans(sample)]
    labels = np.repeat(
        sample["is_secret"].to_numpy(), [len(pieces) for pieces in pieces_by_row]
    )
    if labels.all() or not labels.any():
        raise InputError("Training needs both secrets and other findings")
    findings = [piece for pieces in pieces_by_row for piece in pieces]
    network = CharacterNetwork.trained(findings, labels, config.n_steps, config.seed)

    logits, positives, negatives = _logit_histogram(
        labelled_df.filter(is_holdout), network
    )
    if not (positives.any() and negatives.any()):
        raise InputError("Calibration needs both secrets and other findings")
    slope, intercept = fit_platt_scaling(
        logits + 0.5 / BINS_PER_LOGIT, positives, negatives
    )
    # Cap the threshold at probability 0.5, even if the recall target would allow a higher one.
    recall_threshold = find_recall_threshold(
        logits, positives, config.min_recall, n_unseen
    )
    logit_threshold = min(recall_threshold, -intercept / slope)
    n_true_pos = positives[logits >= logit_threshold].sum()
    n_false_pos = negatives[logits >= logit_threshold].sum()
    return SecretModel(
        network,
        slope,
        intercept,
        threshold=float(sigmoid(slope * logit_threshold + intercept)),
        recall=float(n_true_pos / (positives.sum() + n_unseen)),
        precision=float(n_true_pos / (n_true_pos + n_false_pos)),
    )


def fit_platt_scaling(
    logits: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map logits to probabilities, from per-logit class counts.

    Uses Platt's smoothed targets, which avoid probabilities of 0 and 1 when the classes are
    perfectly separable.
    """
    targets = positives * (positives.sum() + 1) / (positives.sum() + 2) + negatives / (
        negatives.sum() + 2
    )
    inputs = np.stack([logits, np.ones_like(logits)])
    counts = positives + negatives
    params = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(params @ inputs)
        hessian = inputs * (counts * probs * (1 - probs)) @ inputs.T + 1e-6 * np.eye(2)
        params -= np.linalg.solve(hessian, inputs @ (counts * probs - targets))
    if params[0] <= 0:
        raise InputError("The network learned nothing from these findings")
    return float(params[0]), float(params[1])


def find_recall_threshold(
    logits: np.ndarray, positives: np.ndarray, min_recall: float, n_unseen: int = 0
) -> float:
    """Return the highest logit threshold whose Wilson lower bound on recall meets `min_recall`.

    `logits` must be in ascending order. `n_unseen` counts secrets that are missed at any threshold.
    If no threshold meets the target, return the highest one that adds no further false negatives.
    """
    n, z = positives.sum() + n_unseen, CONFIDENCE_Z
    recall = np.cumsum(positives[::-1])[::-1] / n
    margin = z * np.sqrt(recall * (1 - recall) / n + (z / (2 * n)) ** 2)
    lower_bound = (recall + z**2 / (2 * n) - margin) / (1 + z**2 / n)
    return float(logits[(lower_bound >= min_recall) | (recall == recall[0])].max())


def _logit_histogram(
    labelled_df: DataFrame, network: CharacterNetwork
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lower edge, positive count and negative count of each non-empty logit bin."""

    def bin_logits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = (
                np.floor(
                    _predict_logits(network, _to_text_spans(batch)) * BINS_PER_LOGIT
                )
                / BINS_PER_LOGIT
            )
            yield pa.record_batch({"logit": edges, "is_secret": batch["is_secret"]})

    histogram_df = (
        labelled_df.mapInArrow(bin_logits, "logit double, is_secret boolean")
        .groupBy("logit")
        .agg(count_if("is_secret"), count_if(~col("is_secret")))
    )
    return tuple(
        column.to_numpy() for column in histogram_df.toArrow().sort_by("logit").columns
    )


def _to_text_spans(findings: pa.Table | pa.RecordBatch) -> list[tuple[str, int, int]]:
    rows = zip(*(findings[name].to_pylist() for name in Finding._fields))
    return [
        (before + value + after, len(before), len(before) + len(value))
        for before, value, after in rows
    ]


def _predict_logits(
    network: CharacterNetwork, text_spans: list[tuple[str, int, int]]
) -> np.ndarray:
    """Return a clipped logit for each span, taking the maximum over its pieces."""
    pieces = [
        (row, piece)
        for row, span in enumerate(text_spans)
        for piece in extract_findings(*span)
    ]
    logits = np.full(len(text_spans), -math.inf)
    rows = np.array([row for row, _ in pieces], np.int64)
    np.maximum.at(logits, rows, network.logits([piece for _, piece in pieces]))
    return np.clip(logits, -MAX_LOGIT, MAX_LOGIT)
