"""Small test corpora and related helpers. All texts are synthetic."""

import re
from collections.abc import Iterable, Sequence
from importlib.resources import files
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = "ka lo mi ten ra vu sö ñe bri zo al que дом".split()
Document = tuple[int | None, str | None]


def words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(seed: int, count: int) -> str:
    return " ".join(words(Random(seed), count))


def replace_random_words(text: str, seed: int, n_changes: int) -> str:
    """Return `text` with `n_changes` randomly chosen words replaced."""
    rng, tokens = Random(seed), text.split(" ")
    for position in rng.sample(range(len(tokens)), n_changes):
        tokens[position] = f"new{seed}at{position}"
    return " ".join(tokens)


def edge_case_documents() -> list[Document]:
    """Return null, empty, blank, tiny, very long, repetitive and duplicate texts.

    Some of them contain unusual whitespace.
    """
    texts = [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ONE",
        "two words",
        "a b c d e\x1cf \x00 \x00\x00 😀 Ünï İ K",
        "same " * 300,
        "x" * 5000,
        "\x00" * 120,
        "line one\nline one\n\n\nline one \nline one\r\nline one",
        random_text(1, 20_000),
        random_text(2, 120),
        random_text(2, 120),
        random_text(2, 120).replace(" ", "\n"),
        "<|endoftext|> it's  we'll   1,234.5 #*$%&|<> " + random_text(3, 30),
    ]
    return [(doc_id, text) for doc_id, text in enumerate(texts, start=-3)]


def duplicate_id_rows() -> list[Document]:
    """Return an exact duplicate row, an id with two different texts, and rows with null ids."""
    first, second, third = (random_text(seed, 80) for seed in (4, 5, 6))
    return [
        (90, first),
        (90, first),
        (90, second),
        (None, second),
        (None, third),
        (None, None),
    ]


def document_table(rows: Sequence[Document], id_name: str = "doc_id") -> pa.Table:
    ids, texts = zip(*rows) if rows else ((), ())
    return pa.table(
        {id_name: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )


def documents(
    spark: SparkSession, rows: Sequence[Document], id_name: str = "doc_id"
) -> DataFrame:
    return spark.createDataFrame(document_table(rows, id_name)).coalesce(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns, some with nulls, whose names collide with the operators' internal columns."""
    names = "block row key source kept measures changed cell offset carried_0 held_out".split()
    extra_exprs = [f"if(doc_id % 2 = 0, 'extra', null) AS {name}" for name in names]
    extra_exprs += [
        "array(1, null) AS `odd.name`",
        "timestamp_seconds(doc_id) AS start",
    ]
    return docs.selectExpr(*extra_exprs[:3], "*", *extra_exprs[3:])


def lowercase_words(text: str | None) -> list[str]:
    return WORD.findall((text or "").encode().lower().decode())


def shingle_set(tokens: list[str], width: int = 5) -> frozenset:
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def components(n_vertices: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each vertex with the smallest vertex in its connected component."""
    labels = list(range(n_vertices))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def read_reference_sql(name: str) -> str:
    return (files("tieout.llm") / f"{name}.sql").read_text()


def generate_long_text(n_bytes: int = 10_000_000) -> str:
    """Generate a text of at least `n_bytes` bytes with no duplicate lines."""
    rng = Random(7)
    vocabulary = words(rng, 50_000)
    tokens = rng.choices(vocabulary, k=n_bytes // 8)
    return "\n".join(" ".join(tokens[i : i + 90]) for i in range(0, len(tokens), 90))
