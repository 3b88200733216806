"""Five-stage pipeline that turns raw documents into packed training windows.

Each stage consumes the output of the previous one. Outputs are written to Parquet and read back to
truncate the lineage, so losing an executor never recomputes an earlier stage. All stages but the
last preserve their input columns, regardless of their names, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tieout.llm.decontamination import drop_contaminated
from tieout.llm.jaccard_join import drop_near_duplicates
from tieout.llm.packing import pack_documents
from tieout.llm.quality import drop_low_quality
from tieout.llm.queries import piece_digests, read_table, train_seeded_secret_model
from tieout.llm.secrets.scan import redact_secrets
from tieout.storage.scratch import new_output_folder, scratch_space, write_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null and empty texts) or too repetitive."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster.

    Only one row is kept even if that id is duplicated. Texts without words are never clustered
    and are all retained.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an item from the `benchmark` table. Null texts are retained."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secret_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping rows. Other texts, including nulls, are unchanged."""
    return redact_secrets(docs, train_seeded_secret_model(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids` and its position in a window.

    Null texts are packed as empty strings, and duplicate rows are packed once per occurrence.
    """
    return piece_digests(pack_documents(docs), "ids")


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_redaction", secret_redaction),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed pieces.

    Each stage writes to its own subdirectory of `output_dir`, which must not already exist. If
    `output_dir` is omitted, a new directory under `spark.checkpoint.dir` is used.
    """
    output_dir = output_dir or new_output_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_space(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
