"""Predefined corpus queries. Each takes a SparkSession and data directory and returns a DataFrame.

Each query runs one operator over a full table with its production settings. Where the operator
returns text or token ids, the query returns their digests so that runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    exists,
    expr,
    get,
    isnull,
    length,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    when,
    zip_with,
)

from tieout.llm.chat import format_conversations, extract_loss_texts, parse_messages
from tieout.llm.decontamination import find_contamination
from tieout.llm.jaccard_join import find_similar_components
from tieout.llm.lm_scoring import score_documents
from tieout.llm.packing import pack_documents
from tieout.llm.paragraph_dedup import remove_repeated_paragraphs
from tieout.llm.periodic_runs import collapse_periodic_runs
from tieout.llm.piece_model import PieceModel
from tieout.llm.quality import assess_quality
from tieout.llm.secrets.candidates import BASE_DETECTION_RULES
from tieout.llm.secrets.seeding import generate_synthetic_findings
from tieout.llm.secrets.training import SecretModel, train_secret_model
from tieout.llm.sentence_pieces import decoded, encode_documents
from tieout.llm.sharding import assign_shards
from tieout.llm.suffix_dedup import remove_repeated_strings
from tieout.llm.whitening import fit_whitening, identity_error, whiten_embeddings
from tieout.storage.scratch import materialize, scratch_space

N_SHARDS = 16
N_COMPONENTS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on 90% of the corpus."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_documents(read_table(spark, data_dir, "documents"), is_held_out)


def formatted_chats(
    spark: SparkSession, data_dir: str, extra_messages: DataFrame | None = None
) -> DataFrame:
    """Format all conversations, including any `extra_messages`, and return round-trip digests."""
    messages = read_table(spark, data_dir, "conversations")
    if extra_messages is not None:
        messages = messages.select(extra_messages.columns).union(extra_messages)
    return chat_digests(format_conversations(messages))


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the paragraphs and passages of each document that also occur in an earlier one."""
    deduplicated = remove_repeated_paragraphs(read_table(spark, data_dir, "documents"))
    return deduplicated.withColumn("removed_bytes", _total_length("removed_spans"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    return assess_quality(read_table(spark, data_dir, "documents"))


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of roughly equal byte size.

    `law` is always `bytes`. Adding a shard recomputes all boundaries, so `grown_shard` is null.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    return assign_shards(docs.withColumn("text_crc32", checksum), N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token training sequences."""
    return piece_digests(pack_documents(read_table(spark, data_dir, "documents")))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its connected component of exact and near duplicates."""
    return find_similar_components(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items each document contains, verbatim or with different parameters."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing the 50-byte substrings seen in earlier documents."""
    return remove_repeated_strings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_length("removed_spans").alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids, including EOS, and the decoded text."""
    model = PieceModel.load()
    return encode_documents(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(decoded("ids", model), 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each embedding onto the top eight principal components, scaled to unit variance."""
    vectors = read_table(spark, data_dir, "embeddings")
    return whiten_embeddings(vectors, fit_whitening(vectors, N_COMPONENTS)).drop(
        "embedding"
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's periodic runs, with a digest of the collapsed text."""
    return run_digests(collapse_periodic_runs(read_table(spark, data_dir, "documents")))


def train_seeded_secret_model(docs: DataFrame) -> SecretModel:
    """Train a secret detection model on synthetic findings, for a corpus with no reviewed ones."""
    with scratch_space(docs.sparkSession):
        return train_secret_model(materialize(generate_synthetic_findings(docs)))


def piece_digests(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each packed piece's position and token id checksum, followed by `extra_cols`."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Parse each formatted conversation back into messages and return counts and digests.

    `n_turns` counts the original messages and `n_merged_turns` the turns that were written. A
    digest needs the full text, so unlike formatting, this collects all of a conversation's segments.
    """
    segment_struct = struct(
        "segment",
        "text",
        array_join(extract_loss_texts(col("text"), col("loss_spans")), "").alias(
            "masked"
        ),
    )
    messages = col("messages")
    loss_text = array_join("segments.masked", "")
    lines = transform(
        messages, lambda msg: concat_ws("\n", msg.role, msg.text, lit(""))
    )
    return (
        formatted.groupBy("conv_id")
        .agg(
            sort_array(collect_list(segment_struct)).alias("segments"),
            F.sum(length("text")).alias("formatted_chars"),
            F.sum("n_turns").alias("n_merged_turns"),
        )
        .withColumn("messages", parse_messages(array_join("segments.text", "")))
        .select(
            "conv_id",
            size(messages).cast("long").alias("n_turns"),
            sha2(array_join(lines, ""), 256).alias("turns_sha256"),
            length(loss_text).cast("long").alias("loss_chars"),
            sha2(loss_text, 256).alias("loss_sha256"),
            "formatted_chars",
            "n_merged_turns",
        )
    )


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Return each document's most repetitive run, with digests of all runs and the collapsed text."""

    def pick_more_repetitive(best: Column, run: Column) -> Column:
        return when(run.length * best.period > best.length * run.period, run).otherwise(
            best
        )

    def format_run(run: Column) -> Column:
        return concat(concat_ws(",", run.start, run.length, run.period), lit("\n"))

    normalised_text = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    best = aggregate("runs", get("runs", 0), pick_more_repetitive)
    return collapsed.withColumn("best", best).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "best.*",
        expr("1000 * best.length div best.period").alias("exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2(normalised_text, 256).alias("collapsed_sha256"),
    )


def audit_whitening(
    quantised: DataFrame, n_components: int = N_COMPONENTS
) -> DataFrame:
    """Return whitening validation metrics, with one row per valid integer vector and component.

    `explained` is the component's explained variance ratio, and `identity_error` is measured on the
    `whitened` values. `deviation` is the vector's exact squared distance from the mean of all `n`
    vectors, multiplied by n squared, or null on 64-bit overflow.
    """
    whitening = fit_whitening(quantised, n_components)
    whitened_df = whiten_embeddings(quantised, whitening)
    n = lit(whitening.n).cast("long")
    vector = col("embedding").cast("array<long>")
    is_valid = (size(vector) == len(whitening.mean)) & ~exists(vector, isnull)
    sums_df = (
        whitened_df.filter(is_valid)
        .select(posexplode(vector))
        .groupBy("pos")
        .agg(try_sum("col"))
    )
    sums = lit([total for _, total in sorted(sums_df.collect())]).cast("array<long>")
    diffs = zip_with(
        vector, sums, lambda x, total: try_subtract(try_multiply(n, x), total)
    )
    deviation = aggregate(
        diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
    variance_ratios = lit(whitening.explained.tolist()).cast("array<double>")
    return (
        whitened_df.withColumn("deviation", deviation)
        .select("vec_id", "deviation", posexplode("whitened"))
        .select(
            "vec_id",
            (col("pos") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            col("col").alias("whitened"),
            get(variance_ratios, "pos").alias("explained"),
            lit(identity_error(whitened_df, whitening)).alias("identity_error"),
        )
    )


def _total_length(spans_col: str) -> Column:
    return aggregate(
        spans_col, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
