"""Chat formatting: conversations to training text with a loss mask, and back.

A template declares which roles may follow which, how a turn is marked and
whose texts are trained on. A finite-state machine over the roles checks the
order of the turns. Control strings inside texts are escaped, so a text can't
forge a turn and every formatted conversation reads back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written: ``head role line-feed text tail``.

    ``follows`` maps each state (the last role, or ``start``) to the roles that
    may come next. Texts of ``trained`` roles count for the loss.
    """

    head: str = "### "
    tail: str = "</turn>\n"
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })
    trained: tuple[str, ...] = ("assistant",)

    @property
    def escapes(self) -> list[tuple[str, str]]:
        """Control strings and what stands for them inside a text; the backslash comes first."""
        return [("\\", r"\0"), (self.head, r"\1"), (self.tail.strip(), r"\2")]


def escape(text: Column, template: Template) -> Column:
    for control, written in template.escapes:
        text = F.replace(text, F.lit(control), F.lit(written))
    return text


def unescape(text: Column, template: Template) -> Column:
    for control, written in reversed(template.escapes):
        text = F.replace(text, F.lit(written), F.lit(control))
    return text


def accepted_turns(roles: Column, template: Template) -> Column:
    """How many leading turns the state machine accepts; all of them in a valid conversation."""
    moves = F.create_map(*[
        F.lit(part) for state, following in template.follows.items()
        for role in following for part in (f"{state}>{role}", role)
    ])
    start = F.struct(F.lit("start").alias("state"), F.lit(0).alias("accepted"))

    def step(at: Column, role: Column) -> Column:
        state = F.try_element_at(moves, F.concat(at["state"], F.lit(">"), role))
        return F.struct(state.alias("state"), (at["accepted"] + state.isNotNull().cast("int")).alias("accepted"))

    return F.aggregate(roles, start, step)["accepted"]


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation: ``conv_id, segments, accepted``.

    ``turns`` has ``conv_id, turn, role, text``, other columns are ignored.
    ``segments`` lists ``(text, loss)`` in order; joined, their texts are the
    formatted conversation. ``accepted`` counts the leading turns in valid
    order; callers that want valid conversations only compare it with the
    number of turns. Rows are ordered by turn, then role and text; repeated
    rows stay repeated, nulls count as empty. A conversation is one training
    example, so it has to fit into one row.
    """
    ordered = F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))

    def segments(turn: Column) -> Column:
        def segment(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        head = F.concat(F.lit(template.head), escape(F.replace(turn["role"], F.lit("\n"), F.lit(" ")), template), F.lit("\n"))
        return F.array(
            segment(head, F.lit(False)),
            segment(escape(turn["text"], template), turn["role"].isin(*template.trained)),
            segment(F.lit(template.tail), F.lit(False)),
        )

    return turns.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id",
        F.flatten(F.transform("turns", segments)).alias("segments"),
        accepted_turns(F.col("turns.role"), template).alias("accepted"),
    )


def read_back(formatted: Column, template: Template = Template()) -> Column:
    """The turns ``(role, text)`` of a formatted conversation."""
    written = F.split(formatted, rf"\Q{template.tail}\E")
    parts = F.slice(written, F.lit(1), F.size(written) - 1)  # nothing follows the last tail
    return F.transform(parts, lambda part: F.struct(
        unescape(F.substr(F.substring_index(part, "\n", 1), F.lit(len(template.head) + 1)), template).alias("role"),
        unescape(F.substr(part, F.instr(part, "\n") + 1), template).alias("text"),
    ))


def conversation_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Per conversation, what reading the formatted text and its loss mask back gives, as digests."""
    formatted = format_conversations(turns, template).select(
        "conv_id", "accepted",
        F.array_join(F.col("segments.text"), "").alias("formatted"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                 lambda s: unescape(s["text"], template)), "").alias("trained"),
    ).withColumn("turns", read_back(F.col("formatted"), template))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        (F.col("accepted") == F.size("turns")).alias("valid_order"),
    )
