"""Helpers for selecting document columns without name collisions and for sizing Arrow batches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tieout.errors import InputError

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 2**20


def limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at `BATCH_BYTES` and return `docs` unchanged.

    Spark's default is eight times larger, and a running task holds several copies of a batch
    off-heap. A size already configured on the session is not overridden.
    """
    if docs.sparkSession.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        docs.sparkSession.conf.set(BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))
    return docs


def passthrough_column_names(docs: DataFrame) -> list[str]:
    """Return the aliases that `with_passthrough_columns` assigns to the input columns."""
    return [f"carried_{position}" for position in range(len(docs.columns))]


def with_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, followed by all input columns under collision-free aliases."""
    aliases = passthrough_column_names(docs)
    alias_by_name = dict(zip(docs.columns, aliases))
    if missing := {"doc_id", "text"} - alias_by_name.keys():
        raise InputError(f"The documents lack the columns {sorted(missing)}")
    return docs.toDF(*aliases).select(
        col(alias_by_name["doc_id"]).cast("long").alias("doc_id"),
        col(alias_by_name["text"]).cast("string").alias("text"),
        *aliases,
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return with_passthrough_columns(docs).select("doc_id", "text")


def select_case_sensitive(df: DataFrame, *columns: str) -> DataFrame:
    """Select columns by exact name, even if other column names differ from them only in case."""
    alias_by_name = dict(zip(df.columns, passthrough_column_names(df)))
    if missing := set(columns) - alias_by_name.keys():
        raise InputError(f"The table lacks the columns {sorted(missing)}")
    return (
        df.toDF(*passthrough_column_names(df))
        .select(*map(alias_by_name.get, columns))
        .toDF(*columns)
    )


def restore_column_names(df: DataFrame, like: DataFrame) -> DataFrame:
    """Select the passthrough columns of `df` and restore their original names from `like`."""
    return df.select(passthrough_column_names(like)).toDF(*like.columns)
