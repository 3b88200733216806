"""Logistic regression over hashed categorical features, each represented as a short string."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat_ws,
    lit,
    log2,
    map_from_arrays,
    transform,
)

from tieout.functions.literals import typed_literal
from tieout.notices import announce
from tieout.storage.folders import ManagedFolder
from tieout.storage.scratch import checkpoint, get_shared_folder

# Feature hashing keeps the model at this size regardless of the number of distinct features.
NUM_HASH_FEATURES = 2**13
MAX_ITERATIONS = 30
# Regularization strength, as an equivalent number of examples. Avoids overfitting rare features.
PRIOR_STRENGTH = 20.0
PROBABILITY_DIGITS = 6


def trait(name: str, value: Column | str) -> Column:
    """Build a categorical feature of the form `name=value`."""
    return concat_ws("=", lit(name), value)


def log2_bucket(count: Column | str) -> Column:
    """Bucket a count on a log scale: 0, 1, 2 to 3, 4 to 7 and so on. Null is treated as 0."""
    return ceil(log2(coalesce(count, lit(0)) + 1))


def fit_predict_probabilities(
    examples: DataFrame,
    key_cols: Sequence[str],
    label_col: str,
    features: Column,
    prior_strength: float = PRIOR_STRENGTH,
) -> DataFrame:
    """Train a classifier on the examples that are not `held_out`, then score all examples.

    Returns `key_cols`, `label_col`, `held_out` and `probabilities`, a map from each label seen in
    training to its probability. The label must have low cardinality.
    """
    output_cols = [*key_cols, label_col, "held_out"]
    # Each iteration runs a job over all examples, which is fastest with one task per core.
    num_cores = examples.sparkSession.sparkContext.defaultParallelism
    repartitioned = examples.repartition(num_cores, *key_cols).sortWithinPartitions(
        *key_cols
    )
    hashing_tf = HashingTF(
        inputCol="traits",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    featurized = repartitioned.select(*output_cols, features.alias("traits"))
    encoded = checkpoint(hashing_tf.transform(featurized).drop("traits"))

    is_training = ~col("held_out")
    label_counts = dict(
        encoded.filter(is_training).groupBy(label_col).count().collect()
    )
    labels = typed_literal(
        sorted(label_counts), f"array<{dict(examples.dtypes)[label_col]}>"
    )
    if len(label_counts) < 2:
        constant_probs = map_from_arrays(
            labels, array_repeat(lit(1.0), len(label_counts))
        )
        return encoded.select(*output_cols, constant_probs.alias("probabilities"))

    estimator = LogisticRegression(
        labelCol="label_index",
        maxIter=MAX_ITERATIONS,
        regParam=prior_strength / sum(label_counts.values()),
        standardization=False,
    )
    label_index = array_position(labels, col(label_col)) - 1
    model = estimator.fit(
        encoded.filter(is_training).withColumn("label_index", label_index)
    )
    # Round away floating-point noise from the nondeterministic order of gradient aggregation.
    probs = transform(
        vector_to_array("probability"), lambda p: F.round(p, PROBABILITY_DIGITS)
    )
    predictions = _strip_training_summary(examples.sparkSession, model).transform(
        encoded
    )
    return predictions.select(
        *output_cols, map_from_arrays(labels, probs).alias("probabilities")
    )


def report_model_metric(
    spark: SparkSession, label_col: str, metric_name: str, value: float | None
) -> None:
    """Save and log a model's evaluation metric on the holdout set."""
    cols = [lit(label_col), lit(metric_name), lit(value).cast("double")]
    metric_df = (
        spark.range(1, numPartitions=1).select(cols).toDF("label", "measure", "value")
    )
    announce(metric_df, "Held-out quality figures")


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    The summary references the session, which cannot be serialized for tasks once it has observed
    any metrics.
    """
    folder = ManagedFolder(spark, get_shared_folder(spark), "tieout-model")
    try:
        model.write().session(spark).save(folder.path)
        return LogisticRegressionModel.read().session(spark).load(folder.path)
    finally:
        folder.remove()
