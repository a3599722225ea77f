"""Render a dialogue once for each participant, with that participant as the assistant."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    length,
    lit,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillwatch.operators.ranking import with_running_sums
from tillwatch.sources.folders import materialize

_TURN_ORDER = ["is_unnumbered", "turn", "speaker", "text"]


@dataclass(frozen=True)
class ChatTemplate:
    """Headers and delimiters for each turn. `{name}` in the user header is the speaker's name."""

    system_header: str = "<|im_start|>system\n"
    user_header: str = "<|im_start|>user name={name}\n"
    assistant_header: str = "<|im_start|>assistant\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    system_speaker: str = "system"
    unknown_speaker: str = "unknown"

    def header_for_others(self, speaker: Column) -> Column:
        """Return the system or user header used when `speaker` is not the assistant."""
        name = regexp_replace(coalesce(speaker, lit(self.unknown_speaker)), r"\s", "_")
        user_header = replace(lit(self.user_header), lit("{name}"), name)
        return when(speaker == self.system_speaker, self.system_header).otherwise(
            user_header
        )


def _with_parts(turns: DataFrame, part_chars: int) -> DataFrame:
    """Add `part`, the index of the dialogue chunk in which each turn starts.

    Only dialogues longer than `part_chars` need the running sum, which splits them across tasks.
    """
    dialogue_sizes = turns.groupBy("dialogue").agg(F.sum("size").alias("size"))
    long_dialogues = materialize(
        dialogue_sizes.filter(col("size") > part_chars).select("dialogue")
    )
    if long_dialogues.isEmpty():
        return turns.withColumn("part", lit(0).cast("long"))
    # Pre-aggregate duplicate turns so that they cannot cause skew either.
    turn_counts = (
        turns.join(long_dialogues, "dialogue", "left_semi")
        .groupBy(*turns.columns)
        .count()
    )
    running_sums = with_running_sums(
        turn_counts.withColumn("chars", col("size") * col("count")),
        ["dialogue"],
        _TURN_ORDER,
        ["chars"],
    )
    start_offsets = sequence(
        col("chars_so_far") - col("chars"), col("chars_so_far") - 1, col("size")
    )
    chunked = running_sums.select(
        *turns.columns, explode(start_offsets).alias("start")
    ).select(*turns.columns, floor(col("start") / part_chars).alias("part"))
    return chunked.unionByName(
        turns.join(long_dialogues, "dialogue", "left_anti").withColumn("part", lit(0))
    )


def _collect_turns_by_part(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Collect the ordered `turns` of each part, each with its loss `span` in its speaker's view."""
    running_window = Window.orderBy(*_TURN_ORDER).rowsBetween(
        Window.unboundedPreceding, 0
    )
    turns_with_offsets = turns.withColumn(
        "reach", F.sum("size").over(running_window.partitionBy("dialogue", "part"))
    )
    # In a speaker's own view their turns use the assistant header, so each one shifts the offsets.
    speaker_turn_number = row_number().over(
        Window.partitionBy("dialogue", "part", "speaker").orderBy("reach")
    )
    offset_shift = speaker_turn_number * (
        len(template.assistant_header) - length("header")
    )
    end = col("reach") + offset_shift - len(template.separator)
    span = struct(
        (end - len(template.end) - length("text")).alias("start"), end.alias("end")
    )
    turn = struct("reach", "speaker", "header", "text", "span")
    return (
        turns_with_offsets.withColumn("span", span)
        .groupBy("dialogue", "part")
        .agg(sort_array(collect_list(turn)).alias("turns"))
    )


def rotate_perspectives(
    conversations: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Render a training text per dialogue and participant from `conv_id`, `turn` and `text` rows.

    The `participant` is rendered as the assistant and all other speakers as named users. System
    turns keep their role. `loss_spans` defines the loss mask: it lists the participant's own
    messages, including end markers, as code point offsets `[start, end)` into `text`.

    A dialogue longer than `part_chars` is split at turn boundaries into rows with increasing
    `part`. Concatenating the parts in order reproduces the whole dialogue.

    Every row is rendered, including duplicates. Turns are ordered by `turn`, nulls last, then by
    speaker and text. Rows with a null `conv_id` form one dialogue. A null speaker is rendered as
    the unknown user and is not a participant. A dialogue without participants is rendered once,
    with a null `participant`.

    Returns `conv_id`, `participant`, `part`, `text`, `loss_spans` and `n_turns`. A null text is an
    empty turn, other input columns are ignored, and empty input yields an empty result.
    """
    speaker = col(speaker_col).cast("string")
    text = coalesce("text", lit(""))
    header = template.header_for_others(speaker)
    turn_suffix = template.end + template.separator
    turns = conversations.select(
        struct("conv_id").alias("dialogue"),
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        speaker.alias("speaker"),
        text.alias("text"),
        header.alias("header"),
        (length(header) + length(text) + len(turn_suffix)).cast("long").alias("size"),
    )
    turns = _with_parts(turns, part_chars)
    participants = (
        turns.filter(col("speaker") != template.system_speaker)
        .select("dialogue", col("speaker").alias("participant"))
        .distinct()
    )
    perspectives = (
        turns.select("dialogue", "part").distinct().join(participants, "dialogue")
    )

    def is_assistant_turn(turn: Column) -> Column:
        return turn["speaker"] == col("participant")

    def render_turn(turn: Column) -> Column:
        turn_header = when(
            is_assistant_turn(turn), template.assistant_header
        ).otherwise(turn["header"])
        return concat(turn_header, turn["text"], lit(turn_suffix))

    return (
        _collect_turns_by_part(turns, template)
        .join(perspectives, ["dialogue", "part"], "left")
        .select(
            "dialogue.conv_id",
            "participant",
            "part",
            array_join(transform("turns", render_turn), "").alias("text"),
            F.filter("turns", is_assistant_turn)["span"].alias("loss_spans"),
            size("turns").alias("n_turns"),
        )
    )
