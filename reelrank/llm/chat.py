"""Chat formatting: conversations as one training text with a loss mask.

A declarative template names the roles, which role may follow which, which
texts the model learns, and the control strings around a turn.  Control
characters inside texts are escaped, so the formatted text can be split into
its turns again whatever users typed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """``start role middle text end`` makes a turn.

    ``follows`` maps a state (a role, or "" before the first turn) to the roles that
    may come next.  ``escaped`` holds the characters, the backslash first, that are
    replaced inside roles and texts; each control string must contain one of them.
    """

    start: str = "### "
    middle: str = ": "
    end: str = " </turn>\n"
    escaped: str = "\\#:<"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


def escape(text: Column, template: Template) -> Column:
    """Replaces each control character by a backslash and its place in ``template.escaped``."""
    for i, c in enumerate(template.escaped):
        text = F.replace(text, F.lit(c), F.lit(f"\\{i}"))
    return text


def unescape(text: Column, template: Template) -> Column:
    for i, c in reversed(list(enumerate(template.escaped))):
        text = F.replace(text, F.lit(f"\\{i}"), F.lit(c))
    return text


def _final_state(roles: Column, template: Template) -> Column:
    """Runs the roles through the state machine; null once a turn is out of order."""
    steps = F.array(*[F.lit(f"{a}>{b}") for a, after in template.follows.items() for b in after])
    return F.aggregate(roles, F.lit("").cast("string"), lambda state, role: F.when(
        F.array_contains(steps, F.concat(state, F.lit(">"), role)), role))


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation: conv_id, segments, valid.

    ``turns`` has conv_id, turn, role and text.  ``segments`` is an array of (text,
    loss); joined, the texts are the formatted conversation, and loss marks what the
    model learns.  ``valid`` tells whether the roles keep the template's order; a
    conversation that doesn't is formatted all the same.  Null roles and texts count
    as empty; equal turn numbers are ordered by role and text; repeated rows are
    repeated turns; a null conv_id is a conversation of its own.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("_turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    no = F.lit(False)
    parts = F.transform("_turns", lambda t: F.array(
        segment(F.concat(F.lit(template.start), escape(t["role"], template), F.lit(template.middle)), no),
        segment(escape(t["text"], template), t["role"].isin(*template.learned)),
        segment(F.lit(template.end), no)))
    return talks.select("conv_id", F.flatten(parts).alias("segments"),
                        _final_state(F.transform("_turns", lambda t: t["role"]), template).isNotNull().alias("valid"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column, template: Template = Template()) -> Column:
    """All text under the loss mask as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: unescape(s["text"], template)), "")


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns (role, text) of a formatted conversation."""
    def literal(x: str) -> str:
        return "\\Q" + x + "\\E"

    # Escaping leaves no control string inside a role or text, so the first one found is the real one.
    pieces = F.filter(F.split(formatted, literal(template.end)), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(F.substr(p, F.lit(len(template.start) + 1)), template.middle, 1), template).alias("role"),
        unescape(F.regexp_replace(p, f"(?s)^.*?{literal(template.middle)}", ""), template).alias("text")))


def conversation_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Formats conversations, reads the formatted text back and digests what it holds.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline for each turn),
    loss_chars and loss_sha256 (the learned text), formatted_chars and valid.
    """
    talks = format_conversations(turns, template).select(
        "conv_id", "valid", formatted_text(F.col("segments")).alias("_formatted"),
        learned_text(F.col("segments"), template).alias("_learned"))
    read = talks.withColumn("_turns", read_turns(F.col("_formatted"), template))
    listing = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("_turns").cast("long").alias("n_turns"), F.sha2(listing, 256).alias("turns_sha256"),
        F.length("_learned").cast("long").alias("loss_chars"), F.sha2("_learned", 256).alias("loss_sha256"),
        F.length("_formatted").cast("long").alias("formatted_chars"), "valid")
