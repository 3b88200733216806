"""Detect benchmark items in documents, even when their numbers, units or names were changed.

Items and documents are canonicalised into templates, whose token windows are joined on their hash.
A matching window with enough fixed words seeds an alignment between a document and an item, which
is extended with all of the item's windows that match at the same shift. An alignment counts as
contamination if it is long enough and its placeholders are substituted consistently: a value that
the item repeats is replaced the same way each time, and distinct names stay distinct.

An instruction prefix shared by many items does not identify any one of them. Its windows form the
items' *stem*: they are never used as seeds, which also avoids join fan-out to every such item, and
their tokens do not count towards an alignment's length.

Document windows are prefiltered against a size-bounded broadcast bitmap of the items' hashes, so
that very few non-matching windows reach the join.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    arrays_zip,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    forall,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tieout.llm.arrays import range_sums, to_list_array
from tieout.llm.documents import (
    select_id_and_text,
    limit_arrow_batch_size,
    restore_column_names,
    with_passthrough_columns,
)
from tieout.llm.templates import Canonicaliser, TokenKind, Template
from tieout.llm.texts import Texts, shingle_hashes
from tieout.notices import announce
from tieout.operators.skew import SkewedSide, salted_join, join_summary
from tieout.session import run_concurrently
from tieout.storage.scratch import materialize, materialize_result

# The bitmap uses roughly this many bits per benchmark window and is capped at 16 MiB.
BITS_PER_WINDOW = 2**10
MAX_BITMAP_LOG_BITS = 27

WINDOW_SCHEMA = (
    "source struct<id: long, text_hash: long>, reading int, window long, position long,"
    " n_tokens long, tokens array<struct<kind: tinyint, value: long>>,"
    " opens boolean, closes boolean"
)


@dataclass(frozen=True)
class DecontaminationConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    An alignment must cover `min_matched_tokens` of the item, or all of a shorter item. It needs
    `min_fixed_words` non-placeholder words to rule out a chance match, unless it covers the whole
    item and is a standalone sentence or line. Its seed is a window with that many fixed words or,
    if the item has no such window, one with the most fixed words. At least `min_consistency` of
    the substitutions must be consistent.

    A window belongs to an item's stem if it occurs in more than `stem_factor` times as many items
    as that item's rarest window.
    """

    window_tokens: int = 8
    min_fixed_words: int = 4
    min_matched_tokens: int = 13
    min_consistency: float = 0.9
    stem_factor: int = 4


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag, and the `item_ids` that it contains.

    `benchmark` has `item_id` and `text`. For the row's longest alignment, `matched_tokens` is its
    length, `coverage` the fraction of the item matched, and `reparameterised` whether a placeholder
    value was changed.

    Null and empty texts match nothing, and items without any words are reported as unsearchable.
    Duplicate rows and rows with a null id are checked like any other. An item with a null id still
    flags a document but is omitted from `item_ids`. Other columns are ignored, and either table may
    be empty. Long texts are searched in full, using about 40 times their size in memory.
    """
    doc_keys = select_id_and_text(docs).select("doc_id", _source_key("doc_id"))
    return doc_keys.join(
        _find_contaminated_sources(docs, benchmark, rules), "source", "left"
    ).select(
        "doc_id",
        col("best").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("best.matched_tokens", lit(0)).cast("long").alias("matched_tokens"),
        coalesce("best.coverage", lit(0.0)).alias("coverage"),
        coalesce(~col("best.is_verbatim"), lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the rows of `docs` that contain no benchmark item, preserving all columns."""
    keyed_docs = with_passthrough_columns(docs).withColumn(
        "source", _source_key("doc_id")
    )
    return restore_column_names(
        keyed_docs.join(
            _find_contaminated_sources(docs, benchmark, rules), "source", "left_anti"
        ),
        like=docs,
    )


def _source_key(id_column: str) -> Column:
    """Build a non-null join key that distinguishes rows with the same id but different text."""
    row_id = col(id_column).cast("long").alias("id")
    return struct(row_id, xxhash64("text").alias("text_hash")).alias("source")


def _find_contaminated_sources(
    docs: DataFrame, benchmark: DataFrame, rules: DecontaminationConfig
) -> DataFrame:
    """Return each contaminated `source` with its `item_ids` and its `best` alignment."""

    def compute() -> DataFrame:
        item_windows = _item_windows(benchmark, rules)
        doc_windows = _document_windows(docs, item_windows).withColumnsRenamed(
            {"tokens": "found"}
        )
        originals = item_windows.select(
            "reading",
            "window",
            col("source").alias("item"),
            col("position").alias("item_position"),
            col("n_tokens").alias("item_tokens"),
            "tokens",
            "is_seed",
        )
        matches = _match_windows(
            materialize(doc_windows.drop("n_tokens")), originals, rules
        )
        stems = materialize(_stem_positions(item_windows))
        alignments = SkewedSide(_alignments(matches), ["source"], counted_on=matches)
        return (
            salted_join([alignments, stems], ["item", "reading"], "left")
            .filter(_meets_min_coverage(rules))
            .filter(col("consistency") >= rules.min_consistency)
            .groupBy("source")
            .agg(
                sort_array(collect_set("item.id")).alias("item_ids"),
                F.max(struct("matched_tokens", "is_verbatim", "coverage")).alias(
                    "best"
                ),
            )
        )

    return materialize_result(docs.sparkSession, compute)


def _meets_min_coverage(rules: DecontaminationConfig) -> Column:
    """Check that an alignment covers enough of its item, both with and without `stem` tokens."""
    min_tokens = lit(rules.min_matched_tokens)
    is_full_match = col("coverage") == 1
    stem = coalesce("stem", array())
    n_non_stem = col("item_tokens") - size(stem)
    n_non_stem_matched = size(array_except("tokens.place", stem))
    covers_non_stem = is_full_match | (
        (n_non_stem > 0) & (n_non_stem_matched >= least(n_non_stem, min_tokens))
    )
    is_distinctive = (_count_fixed_words() >= rules.min_fixed_words) | (
        is_full_match & col("stands_alone")
    )
    return (
        (col("matched_tokens") >= least("item_tokens", min_tokens))
        & covers_non_stem
        & is_distinctive
    )


def _stem_positions(item_windows: DataFrame) -> DataFrame:
    """Collect the `stem` token positions for each item and reading that has a stem."""
    positions = explode(sequence("position", col("position") + size("tokens") - 1))
    stem_tokens = item_windows.filter("is_stem").select(
        col("source").alias("item"), "reading", positions
    )
    return stem_tokens.groupBy("item", "reading").agg(collect_set("col").alias("stem"))


def _match_windows(
    doc_windows: DataFrame, originals: DataFrame, rules: DecontaminationConfig
) -> DataFrame:
    """Return the seed matches, plus their items' other windows that match at the same shifts.

    Windows that are mostly placeholders match many items, so they are only joined at the positions
    implied by a seed match.
    """
    skewed_windows = SkewedSide(doc_windows, ["source", "position"])
    is_whole_item = col("item_tokens") == size("tokens")
    must_be_standalone = is_whole_item & (_count_fixed_words() < rules.min_fixed_words)
    seed_matches = join_summary(
        skewed_windows, originals.filter("is_seed"), ["reading", "window"]
    )
    seed_matches = materialize(
        seed_matches.filter(~must_be_standalone | (col("opens") & col("closes")))
    )
    shift = (col("position") - col("item_position")).alias("shift")
    shifts = seed_matches.select("source", "item", "reading", shift).distinct()
    candidates = SkewedSide(shifts, ["source", "shift"], counted_on=seed_matches)
    non_seed_matches = (
        salted_join(
            [candidates, originals.filter(~col("is_seed"))], ["item", "reading"]
        )
        .withColumn("position", col("item_position") + col("shift"))
        .join(doc_windows, ["source", "reading", "window", "position"])
    )
    return seed_matches.unionByName(non_seed_matches.drop("shift"))


def _count_fixed_words() -> Column:
    return size(F.filter("tokens", lambda token: token.kind == int(TokenKind.WORD)))


def _alignments(matches: DataFrame) -> DataFrame:
    """Group matching windows by shift into alignments, each bounded by its item's length."""
    aligned_token = struct(
        (col("item_position") + col("offset")).alias("place"),
        "original.kind",
        col("original.value").alias("original"),
        col("found")[col("offset")].value.alias("found"),
    )
    shift = (col("position") - col("item_position")).alias("shift")

    def count_distinct(tokens: Column, *fields: str) -> Column:
        return size(array_distinct(arrays_zip(*(tokens[field] for field in fields))))

    placeholders = F.filter("tokens", lambda token: token.kind != int(TokenKind.WORD))
    names = F.filter("tokens", lambda token: token.kind == int(TokenKind.NAME))
    n_substitutions = count_distinct(placeholders, "original", "found")
    n_one_to_many = n_substitutions - count_distinct(placeholders, "original")
    n_many_to_one = count_distinct(names, "original", "found") - count_distinct(
        names, "found"
    )
    is_first = col("item_position") == 0
    is_last = col("item_position") + size("found") == col("item_tokens")
    is_standalone = bool_or(is_first & col("opens")) & bool_or(is_last & col("closes"))
    return (
        matches.select("*", posexplode("tokens").alias("offset", "original"))
        .groupBy("source", "item", "item_tokens", "reading", shift)
        .agg(
            collect_set(aligned_token).alias("tokens"),
            is_standalone.alias("stands_alone"),
        )
        .withColumns(
            {
                "matched_tokens": size("tokens"),
                "coverage": size("tokens") / col("item_tokens"),
                "consistency": 1
                - (n_one_to_many + n_many_to_one) / greatest(n_substitutions, lit(1)),
                "is_verbatim": forall(
                    "tokens", lambda token: token.original == token.found
                ),
            }
        )
    )


def _item_windows(benchmark: DataFrame, rules: DecontaminationConfig) -> DataFrame:
    """Materialize all windows of the benchmark items, with `is_stem` and `is_seed` flags.

    An item shorter than a window yields one window. A reading with only placeholders yields none.
    """

    def is_searchable(
        template: Template, width: int, starts: np.ndarray, _: np.ndarray
    ) -> np.ndarray:
        item_widths = np.minimum(np.diff(template.bounds), rules.window_tokens)
        n_fixed = range_sums(
            template.kinds == TokenKind.WORD, template.bounds[:-1], template.bounds[1:]
        )
        return ((item_widths == width) & (n_fixed > 0))[template.rows()[starts]]

    items = benchmark.select(
        _source_key("item_id"), col("text").cast("string")
    ).distinct()
    windows = materialize(
        _extract_windows(items, list(range(1, rules.window_tokens + 1)), is_searchable)
    )
    unsearchable_items = items.join(windows, "source", "left_anti").select(
        "source.id", "text"
    )

    join_keys = ["reading", "window"]
    per_item = Window.partitionBy("source", "reading")
    item_counts = windows.groupBy(join_keys).agg(
        F.count_distinct("source").alias("n_items")
    )
    flagged_windows = salted_join(
        [SkewedSide(windows, ["source"]), item_counts], join_keys
    ).withColumn(
        "is_stem", col("n_items") > rules.stem_factor * F.min("n_items").over(per_item)
    )
    n_fixed = when(col("is_stem"), -1).otherwise(_count_fixed_words())
    is_seed = n_fixed >= least(
        F.max(n_fixed).over(per_item), lit(rules.min_fixed_words)
    )
    materialized, _ = run_concurrently(
        benchmark.sparkSession,
        partial(materialize, flagged_windows.withColumn("is_seed", is_seed)),
        partial(
            announce, unsearchable_items, "Benchmark items that cannot be searched for"
        ),
    )
    return materialized


def _document_windows(docs: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the document windows that pass the bitmap prefilter, including false positives."""
    n_windows, widths = item_windows.agg(
        count("*"), collect_set(size("tokens"))
    ).first()
    unused_bits = 64 - min(
        (BITS_PER_WINDOW * (n_windows + 1)).bit_length(), MAX_BITMAP_LOG_BITS
    )
    bitmap_words = (
        item_windows.select(shiftrightunsigned("window", unused_bits).alias("bit"))
        .groupBy(shiftright("bit", 6))
        .agg(bit_or(expr("shiftleft(1L, int(bit & 63))")))
        .toArrow()
    )
    bitmap = np.zeros(2 ** (64 - unused_bits - 6), "<i8")
    bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
    broadcast_bitmap = docs.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))

    def may_match(
        template: Template, width: int, starts: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        bit = (hashes >> unused_bits).view(np.int64)
        return broadcast_bitmap.value[bit >> 3] >> (bit.astype(np.uint8) & 7) & 1 == 1

    return _extract_windows(
        select_id_and_text(docs).select(_source_key("doc_id"), "text"),
        widths,
        may_match,
    )


def _extract_windows(
    rows: DataFrame, widths: list[int], predicate: Callable[..., np.ndarray]
) -> DataFrame:
    """Extract each `source` and `text` row's windows passing `predicate`, per reading and width."""

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        canonicaliser = Canonicaliser()
        for batch in batches:
            for row_slice, texts in Texts.of(batch["text"]).slices():
                for reading, template in canonicaliser.templates(
                    texts.to_strings()
                ).items():
                    remaining = template.remaining()
                    for width in widths:
                        starts = np.flatnonzero(remaining >= width)
                        hashes = shingle_hashes(template.shapes, remaining, width)[
                            starts
                        ]
                        mask = predicate(template, width, starts, hashes)
                        sources = batch["source"][row_slice]
                        yield _build_window_batch(
                            sources,
                            reading,
                            template,
                            width,
                            starts[mask],
                            hashes[mask],
                        )

    return limit_arrow_batch_size(rows).mapInArrow(generate_windows, WINDOW_SCHEMA)


def _build_window_batch(
    sources: pa.Array,
    reading: TokenKind,
    template: Template,
    width: int,
    starts: np.ndarray,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    row_indices = np.searchsorted(template.bounds, starts, side="right") - 1
    token_indices = (starts[:, None] + np.arange(width)).ravel()
    tokens = pa.StructArray.from_arrays(
        [template.kinds[token_indices], template.values[token_indices].view(np.int64)],
        ["kind", "value"],
    )
    return pa.record_batch(
        {
            "source": sources.take(row_indices),
            "reading": np.full(len(starts), reading, np.int32),
            "window": hashes.view(np.int64),
            "position": starts - template.bounds[row_indices],
            "n_tokens": np.diff(template.bounds)[row_indices],
            "tokens": to_list_array(tokens, width * np.arange(len(starts) + 1)),
            "opens": template.opens[starts],
            "closes": template.opens[starts + width],
        }
    )
