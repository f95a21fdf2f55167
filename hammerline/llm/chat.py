"""Chat conversations as training text, with a loss flag for each part of it.

A template declares which role may follow which, as a finite-state machine whose states are
the roles, and which roles are learnt. Everything here is made of DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _user_assistant() -> dict[str, tuple[str, ...]]:
    return {
        "": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Roles that may follow each role ("" at the start), roles that may come last, and
    roles whose texts are learnt."""

    follow: dict[str, tuple[str, ...]] = field(default_factory=_user_assistant)
    last: tuple[str, ...] = ("assistant",)
    learnt: tuple[str, ...] = ("assistant",)


#: A turn is ``<|role|>``, a line end, the text, ``<|end|>`` and a line end.
_OPEN, _CLOSE, _END = "<|", "|>\n", "<|end|>\n"


def escaped(text: Column) -> Column:
    """Text in which no control string can be found: ``<|`` gets a tilde, as do strings
    that already look escaped, so nothing is lost."""
    text = F.regexp_replace(text, r"<(~*)\|", r"<~$1|")
    return F.regexp_replace(text, r"\|(~*)>", r"|~$1>")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    text = F.regexp_replace(text, r"\|~(~*)>", r"|$1>")
    return F.regexp_replace(text, r"<~(~*)\|", r"<$1|")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per conversation: ``conv_id, n_turns, valid, segments``.

    ``segments`` are ``struct<text, loss>`` in order; joined they are the training text.
    ``valid`` tells whether the roles follow the template from start to end; conversations
    that do not are formatted all the same. Null roles and texts count as empty. Turns with
    equal numbers are ordered by role and text, repeated rows are separate turns, and rows
    without a conversation id form one conversation. Other columns are not read.
    """
    part = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
    said = F.struct(
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
    )
    rows = turns.select(F.col(conv_id).alias("conv_id"), said.alias("said"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    moves = F.array(*(F.lit(f"{a}\n{b}") for a, after in template.follow.items() for b in after))
    step = lambda state, one: F.when(F.array_contains(moves, F.concat(state, F.lit("\n"), one["role"])), one["role"])
    end = F.aggregate("said", F.lit("").cast("string"), step)  # null once a turn is out of order
    segments = F.flatten(
        F.transform(
            "said",
            lambda one: F.array(
                part(F.concat(F.lit(_OPEN), escaped(one["role"]), F.lit(_CLOSE)), F.lit(False)),
                part(escaped(one["text"]), one["role"].isin(*template.learnt)),
                part(F.lit(_END), F.lit(False)),
            ),
        )
    )
    return whole.select(
        "conv_id",
        F.size("said").cast("long").alias("n_turns"),
        F.coalesce(end.isin(*template.last), F.lit(False)).alias("valid"),
        segments.alias("segments"),
    )


def training_text(segments: Column) -> Column:
    """The whole training text of a conversation's segments."""
    return F.array_join(F.transform(segments, lambda one: one["text"]), "")


def read_turns(formatted: Column) -> Column:
    """The turns ``struct<role, text>`` of a training text."""
    turns = F.split(formatted, r"<\|end\|>\n")
    turns = F.slice(turns, 1, F.size(turns) - 1)
    # The role ends at the first closing mark: neither role nor text can hold one.
    end = lambda turn: F.locate(_CLOSE, turn)
    return F.transform(
        turns,
        lambda turn: F.struct(
            unescaped(F.substring(turn, F.lit(3), end(turn) - 3)).alias("role"),
            unescaped(F.substring(turn, end(turn) + 3, F.length(turn))).alias("text"),
        ),
    )


def learnt_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    learnt = F.filter(segments, lambda one: one["loss"])
    return F.array_join(F.transform(learnt, lambda one: unescaped(one["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: ``conv_id, n_turns, turns_sha256, loss_chars,
    loss_sha256, formatted_chars, valid``, to compare with the source or between versions."""
    done = format_conversations(turns).select("conv_id", "valid", "segments", training_text(F.col("segments")).alias("formatted"))
    read = done.select("conv_id", "valid", "formatted", read_turns(F.col("formatted")).alias("said"), learnt_text(F.col("segments")).alias("learnt"))
    line = F.transform("said", lambda one: F.concat(one["role"], F.lit("\n"), one["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("said").cast("long").alias("n_turns"),
        F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
