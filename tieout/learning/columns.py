"""Infer a master column's field from its values, for sheets with unrecognized headers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    get,
    least,
    lit,
    map_filter,
    map_keys,
    map_values,
    posexplode,
    regexp_replace,
    upper,
    when,
)

from tieout.functions.literals import string_array_literal
from tieout.functions.text import cell_text, stripped
from tieout.learning.classifier import (
    report_model_metric,
    trait,
    fit_predict_probabilities,
)
from tieout.operators.computed import with_columns_evaluated_once
from tieout.operators.skew import SkewedSide, salted_join
from tieout.rules import MASTER_KIND
from tieout.storage.scratch import materialize

COLUMN_KEY = ["sheet_id", "column_no"]
OTHER_LABEL = "other"
HOLDOUT_INTERVAL = 5
PRIOR_STRENGTH = 1.0

# A cell feature yields one column feature for each threshold that its share of cells reaches. The
# lowest threshold bounds the number of features per column, regardless of the row count.
SHARE_THRESHOLDS = (0.02, 0.25, 0.75)
# Values up to this length are treated as codes and used directly as features.
MAX_CODE_LENGTH = 3
MAX_LENGTH_FEATURE = 16
# Maps each character-class pattern to the placeholder that replaces it in a value's shape.
SHAPE_REPLACEMENTS = {
    "[0-9]+": "9",
    "[A-Z]+": "A",
    "[a-z]+": "a",
    "[А-ЯЁ]+": "Я",
    "[а-яё]+": "я",
}


def suggest_fields(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Predict the field of each column in the master sheets using only its cell values.

    Recognized headers provide the training labels. Every fifth sheet is held out.
    """
    sheets = layouts.filter(col("kind") == MASTER_KIND)
    join_sides = [SkewedSide(rows, ["row_ord"]), sheets.select("sheet_id")]
    rows = materialize(salted_join(join_sides, ["sheet_id"], "left_semi"))
    fill_rate = coalesce("filled_cells", lit(0)) / col("count")
    fill_feature = array(trait("filled_quarters", ceil(fill_rate * 4)))
    examples = (
        _labelled_columns(sheets.join(rows.groupBy("sheet_id").count(), "sheet_id"))
        .join(_value_features(rows), COLUMN_KEY, "left")
        .withColumn("held_out", col("sheet_id") % HOLDOUT_INTERVAL == 0)
    )
    features = concat(fill_feature, coalesce("traits", string_array_literal([])))
    candidates = arrays_zip(
        map_values("probabilities").alias("probability"),
        map_keys("probabilities").alias("field"),
    )
    predicted_field = coalesce(array_max(candidates)["field"], lit(OTHER_LABEL))
    predictions = materialize(
        fit_predict_probabilities(
            examples, COLUMN_KEY, "mapped_field", features, PRIOR_STRENGTH
        )
        .withColumn("predicted_field", predicted_field)
        .drop("probabilities")
    )
    report_model_metric(
        rows.sparkSession, "mapped_field", "accuracy", holdout_accuracy(predictions)
    )
    return predictions


def holdout_accuracy(predictions: DataFrame) -> float | None:
    """Return the prediction accuracy on the holdout set, or None if it is empty."""
    is_correct = col("predicted_field") == col("mapped_field")
    return predictions.filter("held_out").agg(avg(is_correct.cast("int"))).first()[0]


def _labelled_columns(sheets: DataFrame) -> DataFrame:
    column_no = col("column_no")
    matching_fields = map_keys(
        map_filter("columns", lambda _, column: column == column_no)
    )
    is_block = (column_no == col("first_column")) | (column_no == col("second_column"))
    field = coalesce(get(matching_fields, 0), when(is_block, "block"), lit(OTHER_LABEL))
    return (
        sheets.select("*", posexplode("labels").alias("place", "label"))
        .withColumn("column_no", col("place") + 1)
        .withColumn("mapped_field", field)
    )


def _value_features(rows: DataFrame) -> DataFrame:
    """Return `filled_cells` and the frequent cell features (`traits`) of each non-empty column."""
    cells = rows.select("sheet_id", posexplode("cells").alias("place", "cell"))
    value, length = col("value"), F.length("value")
    cell_features = array(
        lit("filled"),
        trait("shape", _value_shape(value)),
        trait("length", least(length, lit(MAX_LENGTH_FEATURE))),
        trait("code", when(length <= MAX_CODE_LENGTH, upper(value))),
        trait("zero_padded", value.startswith("00")),
    )
    feature_counts = materialize(
        with_columns_evaluated_once(
            cells, column_no=col("place") + 1, value=stripped(cell_text("cell"))
        )
        .filter(value != "")
        .select(*COLUMN_KEY, explode(cell_features).alias("trait"))
        .groupBy(*COLUMN_KEY, "trait")
        .count()
    )
    filled_counts = feature_counts.filter(col("trait") == "filled").select(
        *COLUMN_KEY, col("count").alias("filled_cells")
    )
    return (
        salted_join([SkewedSide(feature_counts, ["trait"]), filled_counts], COLUMN_KEY)
        .withColumn("step", explode(lit(list(SHARE_THRESHOLDS))))
        .filter(col("count") >= col("filled_cells") * col("step"))
        .groupBy(*COLUMN_KEY, "filled_cells")
        .agg(collect_list(concat_ws(">", "trait", "step")).alias("traits"))
    )


def _value_shape(value: Column) -> Column:
    for pattern, placeholder in SHAPE_REPLACEMENTS.items():
        value = regexp_replace(value, pattern, placeholder)
    return value
