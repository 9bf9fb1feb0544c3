"""Chat formatting with perspective rotation: one training example per conversation participant."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import with_rank
from tillroll.workspace import materialize

SYSTEM_ROLE = "system"


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit a message. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    name_prefix: str = " name="


def rotate_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 512,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as assistant and the rest as named users.

    ``turns`` must have ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_col``. The ``system`` speaker
    keeps its role and is not a participant. The result has ``conv_id``, ``perspective``, ``part``, ``n_turns``,
    ``text``, ``loss_spans`` and ``n_loss_chars``. The spans (0-based code point offsets, end exclusive) form the loss
    mask: they cover each of the participant's messages and its closing marker.

    To bound row size, conversations are split into parts of ``turns_per_part`` turns, numbered from 0. Every part
    is rendered for every participant, and concatenating the parts' texts gives the full conversation.

    Turns are ordered by ``turn``, speaker and text, nulls last; duplicate rows are kept. Null text is treated as
    empty. A null speaker is an unnamed user, and a conversation without participants gets a null perspective and an
    empty mask. Null ids form one conversation. Markers inside a text or name are escaped with a zero-width space, and
    line breaks in names become spaces. Other columns are ignored, and empty input produces empty output.
    """
    messages = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.struct(
            F.col("turn").isNull().alias("unnumbered"),
            "turn",
            F.col(speaker_col).isNull().alias("unnamed"),
            F.col(speaker_col).cast("string").alias("speaker"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).alias("message"),
    )
    turn_counts = messages.groupBy("conversation").count()
    long_conversations = materialize(
        turn_counts.where(F.col("count") > turns_per_part).select("conversation")
    )
    views = _build_single_part_views(
        messages.join(long_conversations, "conversation", "anti")
    ).unionByName(
        _build_multipart_views(
            messages.join(long_conversations, "conversation", "semi"), turns_per_part
        )
    )
    rendered = views.withColumn(
        "rendered",
        F.transform("messages", lambda message: _render_message(message, template)),
    )
    return rendered.select(
        "conversation.conv_id",
        "perspective",
        "part",
        F.size("messages").alias("n_turns"),
        F.expr(
            "array_join(transform(rendered, m -> concat(m.header, m.body, '\\n')), '')"
        ).alias("text"),
        _loss_spans("rendered").alias("loss_spans"),
    ).withColumn(
        "n_loss_chars",
        F.expr("aggregate(loss_spans, 0L, (n, span) -> n + span.end - span.start)"),
    )


def _build_single_part_views(messages: DataFrame) -> DataFrame:
    """Build views of single-part conversations. Participants come from the part itself, so text is shuffled only once."""
    parts = messages.groupBy("conversation").agg(
        F.sort_array(F.collect_list("message")).alias("messages")
    )
    participants = F.array_remove(
        F.array_compact(F.array_distinct("messages.speaker")), SYSTEM_ROLE
    )
    return parts.withColumn("part", F.lit(0).cast("long")).withColumn(
        "perspective", F.explode_outer(participants)
    )


def _build_multipart_views(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Build views of multipart conversations, ranking their turns across multiple tasks.

    Salting spreads out duplicate rows, whose relative order cannot affect the result.
    """
    salted = messages.withColumn("salt", F.spark_partition_id())
    ranked = with_rank(
        materialize(salted), ["conversation"], ["message", "salt"], "position"
    )
    part = F.expr(f"(position - 1) DIV {turns_per_part}").alias("part")
    parts = ranked.groupBy("conversation", part).agg(
        F.sort_array(F.collect_list("message")).alias("messages")
    )
    speakers = messages.select(
        "conversation", F.col("message.speaker").alias("perspective")
    )
    return parts.join(
        speakers.where(F.col("perspective") != SYSTEM_ROLE).distinct(),
        "conversation",
        "left",
    )


def _render_message(message: Column, template: ChatTemplate) -> Column:
    speaker = message["speaker"]
    is_assistant = F.coalesce(speaker == F.col("perspective"), F.lit(False))
    name = F.concat(
        F.lit(template.name_prefix),
        _sanitize_markers(F.translate(speaker, "\r\n", "  "), template),
    )
    role = (
        F.when(is_assistant, "assistant")
        .when(speaker == SYSTEM_ROLE, SYSTEM_ROLE)
        .otherwise(F.concat_ws("", F.lit("user"), name))
    )
    return F.struct(
        F.concat(F.lit(template.opening), role, F.lit("\n")).alias("header"),
        F.concat(
            _sanitize_markers(message["text"], template), F.lit(template.closing)
        ).alias("body"),
        is_assistant.alias("is_own"),
    )


def _sanitize_markers(text: Column, template: ChatTemplate) -> Column:
    for marker in (template.opening, template.closing):
        text = F.replace(
            text, F.lit(marker), F.lit(f"{marker[:1]}\N{ZERO WIDTH SPACE}{marker[1:]}")
        )
    return text


def _loss_spans(rendered_col: str) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + F.length(message["header"])
        end = start + F.length(message["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        spans = F.when(message["is_own"], F.array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    initial_value = F.expr(
        "struct(0L AS length, CAST(array() AS array<struct<start: bigint, end: bigint>>) AS spans)"
    )
    return F.aggregate(rendered_col, initial_value, accumulate_spans)["spans"]
