import re
from random import Random

import pytest

from tests.llm import corpora
from tests.llm.corpora import documents, random_text
from tests.support.tables import row_multiset, read_rows
from tieout.llm import decontamination, queries
from tieout.llm.decontamination import drop_contaminated, find_contamination

# Synthetic benchmark questions.
QUESTION_TEMPLATE = (
    "{a} rides {x} {unit} to the market, while {b} rides {y} {unit} to the school."
    " If {c} then turns back, how many {unit} has {d} ridden more than {b}?"
)
ORIGINAL_VALUES = dict(a="Tom", b="Anna", c="Tom", d="Tom", x="12", y="5", unit="miles")
CHANGED_VALUES = dict(
    a="Mary Lou", b="Émile", c="Mary Lou", d="Mary Lou", x="1,250.5", y="seven"
)
BENCHMARK_ITEMS = [
    (1, QUESTION_TEMPLATE.format(**ORIGINAL_VALUES)),
    (1, QUESTION_TEMPLATE.format(**ORIGINAL_VALUES)),
    (2, "which river flows through old lemuria?"),
    (None, "某个虚构的问题没有空格也没有编号但是足够长"),
    (3, "why not"),
    (4, None),
    (5, ""),
]
# Each case is (text, matching item ids or None if clean, whether the parameters were changed).
CASES = [
    (QUESTION_TEMPLATE.format(**ORIGINAL_VALUES), [1], False),
    (
        QUESTION_TEMPLATE.format(**ORIGINAL_VALUES).upper().replace(" ", "!!  "),
        [1],
        False,
    ),
    (QUESTION_TEMPLATE.format(**CHANGED_VALUES, unit="kilometres"), [1], True),
    (QUESTION_TEMPLATE.format(**ORIGINAL_VALUES | dict(x="99")).lower(), [1], True),
    (" ".join(QUESTION_TEMPLATE.format(**ORIGINAL_VALUES).split()[3:18]), [1], False),
    (
        f"{BENCHMARK_ITEMS[2][1].title()} {QUESTION_TEMPLATE.format(**ORIGINAL_VALUES)}",
        [1, 2],
        False,
    ),
    (f"前言{BENCHMARK_ITEMS[3][1]}结尾", [], False),
    (
        QUESTION_TEMPLATE.format(
            **CHANGED_VALUES | dict(d="Zed", b="Mary Lou"), unit="yards"
        ),
        None,
        False,
    ),
    (" ".join(QUESTION_TEMPLATE.format(**ORIGINAL_VALUES).split()[3:12]), None, False),
    (
        "Tom 12 miles Anna 5 miles Tom 3 miles Anna 4 miles Tom 1 mile, why not",
        None,
        False,
    ),
]


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_detects_items_with_consistently_substituted_parameters(request, session):
    spark = request.getfixturevalue(session)
    rows = [
        (n, f"{random_text(n, 40)} {case[0]} {random_text(n + 1, 9)}")
        for n, case in enumerate(CASES, 100)
    ]
    clean_rows = corpora.edge_case_documents() + corpora.duplicate_id_rows()
    docs = corpora.with_conflicting_columns(documents(spark, rows + clean_rows))
    result = find_contamination(docs, documents(spark, BENCHMARK_ITEMS, "item_id"))
    expected = [
        (n, item_ids is not None, item_ids or [], params_changed)
        for n, (_, item_ids, params_changed) in enumerate(CASES, 100)
    ] + [(doc_id, False, [], False) for doc_id, _ in clean_rows]
    assert row_multiset(result.drop("matched_tokens", "coverage")) == row_multiset(
        expected
    )


def test_detects_slot_heavy_questions_with_substituted_parameters(spark):
    # Synthetic questions. No window of the second one contains four fixed words.
    items = [
        (1, "Tom has 5 dollars and Anna has 3 dollars. How much in total?"),
        (2, "Tom ran 5 miles, Anna swam 3 miles, Bob rode 9 miles, Eve flew 4 miles."),
    ]
    cases = [
        ("Sam has 7 euros and Lisa has 2 euros. How much in total?", [1], 13),
        (
            "Sam ran 1 yards, Lisa swam 2 yards, Max rode 6 yards, Ida flew 8 yards.",
            [2],
            16,
        ),
        ("Sam has 7 euros and Lisa has 2 yen. How much in total?", [], 0),
        ("Sam has 7 euros and Lisa has 2 euros. Max went home early.", [], 0),
        ("Sam ran 1 yards, Lisa swam 2 yards, Max rode 6 yards, Ida slept.", [], 0),
    ]
    rows = [
        (n, f"{random_text(n, 40)} {case[0]} {random_text(n + 1, 9)}")
        for n, case in enumerate(cases)
    ]
    result = find_contamination(
        documents(spark, rows), documents(spark, items, "item_id")
    )
    expected = [(n, *case[1:]) for n, case in enumerate(cases)]
    assert row_multiset(
        result.select("doc_id", "item_ids", "matched_tokens")
    ) == row_multiset(expected)


def test_short_items_match_only_whole_sentences_or_lines(spark, caplog):
    # Synthetic questions.
    items = [
        "Define photosynthesis briefly.",
        "What is 17 times 23?",
        "Convert 15 miles to km.",
    ]
    items.append("?")
    cases = [
        ("Define photosynthesis briefly.", [0]),
        ("homework\ndefine photosynthesis briefly\nby Monday", [0]),
        ("Try this: What is 19 times 3.5? Then go on.", [1]),
        ("Convert 20 miles to km.", [2]),
        ("We define photosynthesis briefly below.", []),
        ("What is 19 times 31 plus 4?", []),
    ]
    docs = documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    result = find_contamination(
        docs, documents(spark, list(enumerate(items)), "item_id")
    )
    assert row_multiset(result.select("doc_id", "item_ids")) == row_multiset(
        enumerate(case[1] for case in cases)
    )
    assert "cannot be searched for: 1," in caplog.text


def test_shared_instruction_is_not_flagged_and_produces_no_join_matches(
    spark, monkeypatch
):
    def alignments_spy(matches, original=decontamination._alignments):
        source_counts.append(matches.select("source").distinct().count())
        return original(matches)

    source_counts, prefix = [], random_text(70, 17)
    monkeypatch.setattr(decontamination, "_alignments", alignments_spy)
    items = [(n, f"{prefix} {random_text(1000 + n, 15)}") for n in range(100)]
    rows = [(n, f"{prefix} other {random_text(2000 + n, 15)}") for n in range(100)]
    rows += [
        (100, items[7][1]),
        (101, random_text(1008, 15)),
        (102, f"{prefix} {random_text(1009, 3)}"),
    ]
    result = find_contamination(
        documents(spark, rows), documents(spark, items, "item_id")
    )
    contaminated_df = result.filter("contaminated").select("doc_id", "item_ids")
    assert row_multiset(contaminated_df) == row_multiset([(100, [7]), (101, [8])])
    assert source_counts == [3]


def test_random_templates_match_only_with_consistent_slot_values(spark):
    rng, items, rows, expected = Random(0), [], [], []
    names = ["Tom", "Anna", "Émile", "Zed", "Ida"]
    units = ["miles", "euros", "hours", "litres"]

    def sample_params():
        sampled = [*rng.sample(names, 2), *rng.sample(range(999), 2), rng.choice(units)]
        values = dict(zip(["a", "b", "x", "y", "unit"], sampled))
        return values | {"again": values["a"]}

    for n in range(150):
        slots = rng.sample(["{a}", "{b}", "{again}", "{x} {unit}", "{y}"], 5)
        fixed_parts = [random_text(10 * n + i, i % 3 + 1) for i in range(len(slots))]
        template = " ".join(
            f"{slot} {words}" for slot, words in zip(slots, fixed_parts)
        )
        items.append((n, template.format(**sample_params())))
        is_consistent = n % 3 > 0
        variant = template.format(
            **sample_params() | ({} if is_consistent else {"again": "Nobody"})
        )
        rows.append(
            (n, f"{random_text(3000 + n, 20)} {variant} {random_text(4000 + n, 20)}")
        )
        expected.append((n, [n] * is_consistent))
    result = find_contamination(
        documents(spark, rows), documents(spark, items, "item_id")
    )
    assert row_multiset(result.select("doc_id", "item_ids")) == row_multiset(expected)


def test_sample_contamination_matches_ngram_overlap_reference(spark, sample_dir):
    def extract_ngrams(text: str) -> frozenset:
        return corpora.shingle_set(re.findall(r"[^\W_]+", text.lower()), 13)

    items = [
        (row["item_id"], extract_ngrams(row["text"]))
        for row in read_rows(sample_dir, "benchmark")
    ]
    docs = [
        (row["doc_id"], extract_ngrams(row["text"]))
        for row in read_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, sorted(i for i, item_ngrams in items if item_ngrams & doc_ngrams))
        for doc_id, doc_ngrams in docs
    ]
    result = queries.benchmark_contamination(spark, sample_dir)
    assert any(item_ids for _, item_ids in expected)
    assert row_multiset(result.select("doc_id", "item_ids")) == row_multiset(expected)


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    contaminated_rows = [
        (90, BENCHMARK_ITEMS[0][1]),
        (90, BENCHMARK_ITEMS[0][1]),
        (None, BENCHMARK_ITEMS[2][1]),
    ]
    docs, clean_docs = (
        corpora.with_conflicting_columns(
            documents(spark, rows + corpora.duplicate_id_rows())
        )
        for rows in (contaminated_rows, [])
    )
    result = drop_contaminated(docs, documents(spark, BENCHMARK_ITEMS, "item_id"))
    assert result.dtypes == docs.dtypes
    assert row_multiset(result) == row_multiset(clean_docs)


def test_handles_empty_documents_or_benchmark(spark):
    docs = documents(spark, BENCHMARK_ITEMS)
    empty_df = documents(spark, [])
    assert find_contamination(empty_df, docs.toDF("item_id", "text")).collect() == []
    assert row_multiset(
        drop_contaminated(docs, empty_df.toDF("item_id", "text"))
    ) == row_multiset(docs)
