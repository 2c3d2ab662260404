"""Multi-party dialogues as chat training examples, one from each participant's perspective.

A participant's own turns are written as the assistant's and everyone else's as those of named
users, in ChatML. Only the assistant's turns are trained on. Everything is a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.llm.documents import text_or_empty
from saldo.operators.joins import LookupTable
from saldo.operators.running import with_running_total

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

_TURN_MARKER_PATTERN = r"<\|(im_(?:start|end))\|>"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def rotate_perspectives(
    turns: DataFrame, speaker: str = "role", part_chars: int = 131_072
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, a speaker and ``text`` once for each participant.

    A result row has the ``perspective``, the rendered ``text`` and its ``loss_spans``: the ranges
    of code points, end excluded, of the assistant's words and end markers. All else is masked.
    The speaker ``system`` is no participant and keeps that role in every perspective.

    A dialogue goes on in a new ``part`` after every ``part_chars`` characters, between two turns,
    so no task holds a huge one whole and no turn is cut or lost. Every part is rendered for every
    participant of the dialogue, without spans for one who is silent in it, so a perspective's parts
    add up to the whole dialogue. A dialogue of only system turns has one, null, perspective.

    A null text is empty, and a null or blank speaker is ``unknown``. Null turn numbers come last,
    ties go by speaker and text, and repeated rows are repeated turns. Rows without a ``conv_id``
    form one dialogue. Markers inside a text or name get spaces, so that they can't pose as a turn.
    Other columns are ignored, and no rows give no rows.
    """
    name = F.trim(F.regexp_replace(F.col(speaker).cast("string"), r"\s+", " "))
    cleaned = turns.select(
        # Unlike the id, a struct of it is never null.
        F.struct("conv_id").alias("dialogue"),
        "turn",
        _escape_turn_markers(
            F.coalesce(F.nullif(name, F.lit("")), F.lit(UNKNOWN_SPEAKER))
        ).alias("speaker"),
        _escape_turn_markers(text_or_empty()).alias("text"),
    )
    size = F.length(_render_turn(F.struct("speaker", "text"), F.lit(None))).cast("long")
    numbered = with_running_total(
        cleaned, "dialogue", ["turn", "speaker", "text"], size
    )
    part = F.floor((F.col("running_total") - size) / part_chars)
    parts = numbered.groupBy("dialogue", part.alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("row_no", "speaker", "text"))).alias(
            "turns"
        )
    )

    me = F.col("perspective")
    speakers = cleaned.select("dialogue", F.col("speaker").alias("perspective"))
    participants = speakers.filter(me != SYSTEM).distinct()
    by_dialogue = LookupTable(participants, ["dialogue"], cleaned.select("dialogue"))
    return by_dialogue.join(parts, ["dialogue"]).select(
        "dialogue.conv_id",
        "part",
        me,
        F.size("turns").alias("n_turns"),
        F.array_join(
            F.transform("turns", lambda turn: _render_turn(turn, me)), ""
        ).alias("text"),
        _compute_loss_spans(F.col("turns"), me).alias("loss_spans"),
    )


def trained_chars(spans: Column | str = "loss_spans") -> Column:
    """The number of code points that the mask leaves to train on."""
    return F.aggregate(
        spans, F.lit(0), lambda total, span: total + span["end"] - span["start"]
    )


def _escape_turn_markers(text: Column) -> Column:
    return F.regexp_replace(text, _TURN_MARKER_PATTERN, "<| $1 |>")


def _render_header(turn: Column, me: Column) -> Column:
    role = (
        F.when(turn["speaker"] == SYSTEM, SYSTEM)
        .when(turn["speaker"] == me, "assistant")
        .otherwise(F.concat(F.lit("user name="), turn["speaker"]))
    )
    return F.concat(F.lit(TURN_START), role, F.lit("\n"))


def _render_turn(turn: Column, me: Column) -> Column:
    return F.concat(_render_header(turn, me), turn["text"], F.lit(f"{TURN_END}\n"))


def _compute_loss_spans(turns: Column, me: Column) -> Column:
    def after(so_far: Column, turn: Column) -> Column:
        start = so_far["length"] + F.length(_render_header(turn, me))
        end = start + F.length(turn["text"]) + len(TURN_END)
        with_own = F.array_append(
            so_far["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["speaker"] == me, with_own).otherwise(so_far["spans"])
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    nothing = F.struct(
        F.lit(0).alias("length"), F.array().cast(_SPANS_TYPE).alias("spans")
    )
    return F.aggregate(turns, nothing, after)["spans"]
