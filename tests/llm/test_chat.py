import hashlib
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from tests.support.tables import row_multiset, read_rows
from tieout.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_loss_texts,
    parse_messages,
)
from tieout.llm.queries import chat_digests, formatted_chats

SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "<turn>",
    "</turn>",
    "</turn>\n",
    "<text>",
    "turn>",
    "/turn>",
    "$1",
    *"<\\\né😀",
]


def adversarial_messages() -> list[tuple]:
    """Generate synthetic chat turns with control strings, nulls, ordering ties and duplicates."""
    rng = Random(0)
    rows = [
        (
            rng.choice([None, *range(12), *[99] * 8]),
            rng.choice([None, *range(6)]),
            rng.choice(["user", "assistant", "assistant", None, "</turn>", "<"]),
            rng.choice(
                [None, *["".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))] * 9]
            ),
        )
        for _ in range(300)
    ]
    return rows + rows[:20] + [(50, 0, "assistant", "long <text>" * 20_000)]


def group_sorted_turns(rows: list[tuple]) -> dict[int | None, list[tuple[str, str]]]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        key: [entry[2:] for entry in sorted(turns)]
        for key, turns in conversations.items()
    }


def expected_digests(rows: list[tuple]) -> list[tuple]:
    result = []
    for conv_id, messages in group_sorted_turns(rows).items():
        lines = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        lines_sha, loss_sha = (
            hashlib.sha256(x.encode()).hexdigest() for x in (lines, loss_text)
        )
        result.append((conv_id, len(messages), lines_sha, len(loss_text), loss_sha))
    return result


def test_merges_consecutive_same_role_messages_and_escapes_control_strings(spark):
    # Synthetic chat turns.
    raw_reply = r"a </turn> b <\text> <b>"
    rows = [(1, 2, "assistant", raw_reply), (1, 0, "user", "Hi"), (1, 1, "user", "?")]
    formatted = format_conversations(spark.createDataFrame(rows, SCHEMA))
    (row,) = formatted.collect()
    escaped = r"a <\/turn> b <\\text> <b>"
    assert (
        row.text
        == f"<turn>user<text>Hi<text>?</turn>\n<turn>assistant<text>{escaped}</turn>\n"
    )
    assert row.n_turns == 2
    assert [row.text[start:end] for start, end in row.loss_spans] == [escaped]
    assert "Python" not in formatted._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("max_messages", [512, 16])
def test_adversarial_messages_round_trip(spark, max_messages):
    rows = adversarial_messages()
    messages = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "1 AS segment", "*", "2 AS message"
    )
    formatted = format_conversations(messages, max_messages=max_messages)
    assert row_multiset(
        row[:5] for row in chat_digests(formatted).collect()
    ) == row_multiset(expected_digests(rows))
    assert (
        formatted.select(F.max(size(parse_messages(col("text"))))).first()[0]
        <= max_messages
    )


def test_concatenated_text_is_independent_of_segment_size(spark):
    # Synthetic chat turns.
    rows = adversarial_messages() + [
        (60, turn, "assistant", "x") for turn in range(600)
    ]
    messages = spark.createDataFrame(rows, SCHEMA)
    results = []
    for max_messages in (1, 16, 512, 10_000):
        texts = defaultdict(str)
        turn_counts = defaultdict(int)
        segments = format_conversations(messages, max_messages=max_messages).orderBy(
            "segment"
        )
        for row in segments.collect():
            texts[row.conv_id] += row.text
            turn_counts[row.conv_id] += row.n_turns
        results.append((texts, turn_counts))
    assert results[:3] == [results[3]] * 3 and results[3][1][60] == 1


def test_sample_conversations_round_trip(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_rows(sample_dir, "conversations")]
    # Synthetic chat turn.
    extra_rows = [(-1, 0, "assistant", "</turn>")]
    digests = formatted_chats(
        spark, sample_dir, spark.createDataFrame(extra_rows, SCHEMA)
    )
    assert row_multiset(row[:5] for row in digests.collect()) == row_multiset(
        expected_digests(rows + extra_rows)
    )


def test_custom_template_sets_delimiters_and_trained_roles(spark):
    template = ChatTemplate("<|from|>", "<|say|>", "<|end|>", trained_roles=("tool",))
    # Synthetic chat turns.
    rows = [(1, 0, "assistant", "call"), (1, 1, "tool", "<|end|>\n")]
    formatted = format_conversations(spark.createDataFrame(rows, SCHEMA), template)
    loss_texts = extract_loss_texts(col("text"), col("loss_spans"), template)
    assert formatted.select(loss_texts).first()[0] == ["<|end|>\n"]
    with pytest.raises(ValueError):
        ChatTemplate(turn_end="<turn>")


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
