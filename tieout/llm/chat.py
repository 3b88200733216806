"""Conversations as training text with a loss mask, in built-in expressions only.

A conversation's messages are collected and sorted, neighbours with the same role are merged into
one turn, and the turns are written one after the other:

    <turn>user<text>Hello<text>Anyone there?</turn>
    <turn>assistant<text>Yes.</turn>

Every message keeps its own `<text>` mark, so that the rows can be read back exactly.
"""

import re
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    isnull,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from tieout.operators.numbering import number_rows
from tieout.storage.scratch import materialize

# The roles of the messages just before and after a segment.
NEIGHBOUR_ROLE_COLUMNS = ("role_before", "role_after")


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings, and the roles whose messages are trained on.

    Where a text holds a control string, a backslash is put after its first character. A text that
    already looks like that gets one more, so escaping can be undone and touches nothing else.
    """

    turn_start: str = "<turn>"
    message_start: str = "<text>"
    turn_end: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        is_tag = [re.fullmatch(r"<[^<>\\]+>", mark) for mark in set(self._marks)]
        if len(is_tag) < len(self._marks) or not all(is_tag):
            raise ValueError(
                "The control strings must be three different tags such as <turn>"
            )

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, "<" + self._before_rest_of_mark, r"<\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"<\\" + self._before_rest_of_mark, "<")

    @property
    def closing(self) -> str:
        return self.turn_end + "\n"

    @property
    def _marks(self) -> tuple[str, ...]:
        return self.turn_start, self.message_start, self.turn_end

    @property
    def _before_rest_of_mark(self) -> str:
        rests = "|".join(_literal_pattern(mark[1:]) for mark in self._marks)
        return rf"(?=\\*+(?:{rests}))"


def format_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_messages: int = 512,
) -> DataFrame:
    """Rows of `conv_id`, `turn`, `role` and `text`, formatted.

    The result has `conv_id`, `segment`, the formatted `text`, its `n_turns` after merging, and
    `loss_spans`: the `start` and `end` in characters of each message that is trained on. A
    conversation with more than `max_messages` messages goes on in further segments, numbered from
    0, so that no task holds more than that many of them. A turn goes on from one segment into the
    next, and counts where it opens: joined up, the segments are the same text for any such limit.

    A null text or role is empty. Messages without a turn number come last, ties go by role and
    text, and repeated rows are all kept. Rows without a `conv_id` form one conversation. Other
    columns are ignored, and an empty table gives no rows. A long text is written whole; a segment
    takes a few times its size in memory.
    """
    rows = messages.select(
        struct("conv_id").alias("conversation"),
        struct(
            isnull("turn").alias("is_unnumbered"),
            "turn",
            *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
        ).alias("message"),
    )
    return (
        _assign_segments(rows, max_messages)
        .groupBy("conversation", "segment")
        .agg(
            sort_array(collect_list("message")).alias("messages"),
            *(F.max(name).alias(name) for name in NEIGHBOUR_ROLE_COLUMNS),
        )
        .withColumn("merged", _merge_consecutive_roles(col("messages"), template))
        .withColumn("turns", _add_turn_delimiters(col("merged"), template))
        .select(
            "conversation.conv_id",
            "segment",
            _render_turns(col("turns"), template).alias("text"),
            size(array_remove("turns.opening", "")).cast("long").alias("n_turns"),
            _loss_spans(col("turns"), template).alias("loss_spans"),
        )
    )


def parse_messages(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The `role` and original `text` of each message in a formatted text."""

    def messages_of(parts: Column) -> Column:
        role = template.unescape(substr(parts[0], lit(len(template.turn_start) + 1)))
        return transform(
            F.slice(parts, 2, size(parts)),
            lambda part: struct(
                role.alias("role"), template.unescape(part).alias("text")
            ),
        )

    turns = array_remove(split(text, _literal_pattern(template.closing)), "")
    between_messages = _literal_pattern(template.message_start)
    parted = transform(turns, lambda turn: split(turn, between_messages))
    return flatten(transform(parted, messages_of))


def extract_loss_texts(
    text: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """The original texts under the loss mask."""
    return transform(
        spans,
        lambda span: template.unescape(
            text.substr(span.start + 1, span.end - span.start)
        ),
    )


def _assign_segments(rows: DataFrame, max_messages: int) -> DataFrame:
    """Overlong conversations are numbered by a sort over all tasks; the rest need no numbers."""
    sizes = rows.groupBy("conversation").count()
    overlong = materialize(
        sizes.filter(col("count") > max_messages).select("conversation")
    )
    no_neighbours = dict.fromkeys(NEIGHBOUR_ROLE_COLUMNS, lit(None).cast("string"))
    whole = rows.withColumns({"segment": lit(0).cast("long"), **no_neighbours})
    if overlong.isEmpty():
        return whole
    numbered = number_rows(
        rows.join(overlong, "conversation", "left_semi"),
        ["conversation"],
        ["message"],
        "number",
    )
    previous, own, following = (
        floor((col("number") - n) / max_messages) for n in (2, 1, 0)
    )
    parts = [numbered.select("conversation", "message", own.alias("segment"))]
    for name, told in zip(NEIGHBOUR_ROLE_COLUMNS, (following, previous)):
        role = col("message.role").alias(name)
        at_the_edge = numbered.filter((told != own) & (told >= 0))
        parts.append(at_the_edge.select("conversation", role, told.alias("segment")))
    short = whole.join(overlong, "conversation", "left_anti")
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), parts, short
    )


def _merge_consecutive_roles(messages: Column, template: ChatTemplate) -> Column:
    """The runs of messages with one role, each as that `role` and the escaped `texts`."""

    def add(turns: Column, message: Column) -> Column:
        def turn(texts: Column) -> Column:
            return struct(message.role.alias("role"), texts.alias("texts"))

        last = try_element_at(turns, lit(-1))
        text = template.escape(message.text)
        extended = turn(array_append(last.texts, text))
        return when(
            last.role == message.role,
            array_append(F.slice(turns, 1, size(turns) - 1), extended),
        ).otherwise(array_append(turns, turn(array(text))))

    no_turns = array().cast("array<struct<role: string, texts: array<string>>>")
    return aggregate(messages, no_turns, add)


def _add_turn_delimiters(turns: Column, template: ChatTemplate) -> Column:
    """The turns with their `opening` and `closing`, blank where one spans two segments."""

    def marked(turn: Column, at: Column) -> Column:
        is_resumed = (at == 0) & (turn.role == col("role_before"))
        goes_on = (at == size(turns) - 1) & (turn.role == col("role_after"))
        opening = concat(lit(template.turn_start), template.escape(turn.role))
        opened = turn.withField("opening", when(is_resumed, "").otherwise(opening))
        return opened.withField(
            "closing", when(goes_on, "").otherwise(template.closing)
        )

    return transform(turns, marked)


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    def render(turn: Column) -> Column:
        body = concat_ws(template.message_start, turn.opening, turn.texts)
        return concat(body, turn.closing)

    return array_join(transform(turns, render), "")


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    """Walk through the lengths of what `_rendered` writes, noting the messages to train on."""

    def cursor(position: Column, spans: Column) -> Column:
        return struct(position.cast("long").alias("position"), spans.alias("spans"))

    def past_turn(before: Column, turn: Column) -> Column:
        def past_message(at: Column, text: Column) -> Column:
            start = at.position + len(template.message_start)
            end = start + length(text)
            noted = array_append(
                at.spans, struct(start.alias("start"), end.alias("end"))
            )
            is_trained = turn.role.isin(list(template.trained_roles))
            return cursor(end, when(is_trained, noted).otherwise(at.spans))

        return aggregate(
            turn.texts,
            cursor(before.position + length(turn.opening), before.spans),
            past_message,
            lambda at: cursor(at.position + length(turn.closing), at.spans),
        )

    no_spans = array().cast("array<struct<start: bigint, end: bigint>>")
    return aggregate(turns, cursor(lit(0), no_spans), past_turn).spans


def _literal_pattern(text: str) -> str:
    return rf"\Q{text}\E"
