"""Format conversations for training by a declarative template, with loss flags per segment.

A finite-state machine over the roles checks the order of turns.  Every turn
becomes segments of template and text; the loss flag marks the texts that a model
is trained to produce.  Control strings inside texts are escaped, so the marks of
the output are the template's alone and :func:`read_back` restores every turn.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEGMENTS = "array<struct<text:string,loss:boolean>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn, the roles trained on and the allowed order of roles.

    ``moves`` maps (state, role) to the next state, from ``start``; a conversation is
    valid if it ends in one of ``final``.  Marks must begin with ``control``, but ``after_role``, which must not
    be empty, may be any text.
    """

    open_turn: str = "<|im_start|>"
    after_role: str = "\n"
    close_turn: str = "<|im_end|>\n"
    control: str = "<|"
    trained: tuple[str, ...] = ("assistant",)
    start: str = "start"
    final: tuple[str, ...] = ("answered",)
    moves: dict[tuple[str, str], str] = field(default_factory=lambda: {
        ("start", "system"): "briefed", ("start", "user"): "asked", ("briefed", "user"): "asked",
        ("asked", "assistant"): "answered", ("answered", "user"): "asked"})


def _escape(text: Column, template: ChatTemplate) -> Column:
    """Put a backslash before backslashes and inside control strings."""
    broken = template.control[0] + "\\" + template.control[1:]
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit(template.control), F.lit(broken))


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation: conv_id, segments (text and loss flag each), valid.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns are ordered by turn,
    role and text, nulls first, and repeated ones are all kept.  A null role or text is
    empty.  Conversations with an invalid order of roles are formatted too, with ``valid`` false.
    """
    template = template or ChatTemplate()
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    moves = F.create_map(*[F.lit(x) for (state, role), then in template.moves.items()
                           for x in (f"{state} {role}", then)])
    state = F.aggregate("turns", F.lit(template.start), lambda now, turn: F.coalesce(
        F.try_element_at(moves, F.concat_ws(" ", now, turn["role"])), F.lit("invalid")))

    def segment(text: Column, loss: Column | bool) -> Column:
        return F.struct(text.alias("text"), (loss if isinstance(loss, Column) else F.lit(loss)).alias("loss"))

    def segments(turn: Column) -> Column:
        # The first sign of what ends a role is escaped in it as well.
        role = _escape(turn["role"], template)
        if not template.after_role.startswith(template.control[0]):
            role = F.replace(role, F.lit(template.after_role[0]), F.lit("\\" + template.after_role[0]))
        head = F.concat(F.lit(template.open_turn), role, F.lit(template.after_role))
        return F.array(segment(head, False),
                       segment(_escape(turn["text"], template), turn["role"].isin(*template.trained)),
                       segment(F.lit(template.close_turn), False))

    return grouped.select("conv_id", F.flatten(F.transform("turns", segments)).cast(SEGMENTS).alias("segments"),
                          state.isin(*template.final).alias("valid"))


def formatted_text(segments: Column) -> Column:
    """The whole training text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: _unescape(s["text"])), "")


def read_back(text: Column, template: ChatTemplate | None = None) -> Column:
    """The turns, as an array of (role, text), that :func:`formatted_text` was made from."""
    template = template or ChatTemplate()
    end = rf"\Q{template.after_role}\E"
    role = rf"(?s)\A((?:\\.|(?!{end})[^\\])*+){end}"
    parts = F.slice(F.split(text, rf"\Q{template.open_turn}\E"), F.lit(2), F.length(text) + 1)
    return F.transform(parts, lambda part: F.struct(
        _unescape(F.regexp_extract(part, role, 1)).alias("role"),
        _unescape(F.substring_index(F.regexp_replace(part, role, ""), template.close_turn, 1)).alias("text")))
