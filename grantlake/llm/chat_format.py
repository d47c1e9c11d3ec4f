"""Build training examples from multi-party dialogues, one from each participant's perspective.

In a participant's example, that speaker is the assistant and everyone else is a named user::

    <|im_start|>user name=ada
    Shall we start?<|im_end|>
    <|im_start|>assistant
    Yes.<|im_end|>

The loss mask covers the assistant's message bodies, including end markers. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.core.ordering import OrderedGroups
from grantlake.core.partitioning import KeySkew
from grantlake.llm.frames import let, text_or_empty

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"


def _sanitize_markers(text: Column) -> Column:
    """Strip the pipes from chat markers in the text, so a speaker cannot inject a fake turn."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<$1>")


def _group_dialogue_parts(
    turns: DataFrame, speaker_col: str, max_turns: int
) -> DataFrame:
    """Collect a sorted ``turns`` array for each ``dialogue`` and ``part``."""
    df = turns.select(
        F.struct("conv_id").alias("dialogue"),
        F.isnull("turn").alias("unplaced"),
        "turn",
        F.coalesce(F.col(speaker_col).cast("string"), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        text_or_empty().alias("text"),
    )
    turn_order = ["unplaced", "turn", "speaker", "text"]
    dialogues = OrderedGroups(["dialogue"], turn_order)
    # All steps share one shuffle, unless a dialogue is too large for one task and must be numbered in slices.
    is_balanced = KeySkew(df, "dialogue").is_even
    df = (
        df.repartition("dialogue").distinct()
        if is_balanced
        else dialogues.slice(df.distinct())
    )
    return (
        dialogues.running_total(df, "place", F.lit(1))
        .groupBy("dialogue", F.floor((F.col("place") - 1) / max_turns).alias("part"))
        .agg(F.sort_array(F.collect_list(F.struct(*turn_order))).alias("turns"))
    )


def _format_message(turn: Column, perspective: Column) -> Column:
    is_assistant = turn["speaker"] == perspective
    user_role = F.concat(
        F.lit("user name="),
        F.regexp_replace(_sanitize_markers(turn["speaker"]), r"\s", "_"),
    )
    role = (
        F.when(is_assistant, "assistant")
        .when(turn["speaker"] == SYSTEM, SYSTEM)
        .otherwise(user_role)
    )
    return F.struct(
        F.concat(F.lit(START), role, F.lit("\n")).alias("header"),
        F.concat(_sanitize_markers(turn["text"]), F.lit(END)).alias("body"),
        is_assistant.alias("is_own"),
    )


def _compute_loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + F.length(message["header"])
        stop = start + F.length(message["body"])
        spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), stop.alias("stop"))
        )
        return F.struct(
            (stop + 1).alias("length"),
            F.when(message["is_own"], spans).otherwise(acc["spans"]).alias("spans"),
        )

    empty_spans = F.array().cast("array<struct<start: long, stop: long>>")
    initial_state = F.struct(
        F.lit(0).cast("long").alias("length"), empty_spans.alias("spans")
    )
    return F.aggregate(messages, initial_state, accumulate_spans)["spans"]


def _build_example(messages: Column) -> Column:
    lines = F.transform(
        messages,
        lambda message: F.concat(message["header"], message["body"], F.lit("\n")),
    )
    assistant_messages = F.filter(messages, lambda message: message["is_own"])
    return F.struct(
        F.concat_ws("", lines).alias("text"),
        _compute_loss_spans(messages).alias("loss_spans"),
        F.size(messages).cast("long").alias("n_turns"),
        F.length(F.concat_ws("", assistant_messages["body"]))
        .cast("long")
        .alias("n_loss_chars"),
    )


def rotate_perspectives(
    turns: DataFrame, speaker_col: str = "role", max_turns: int = 1024
) -> DataFrame:
    """Render each dialogue once per participant, from ``conv_id``, ``turn``, ``text`` and the speaker column.

    Returns ``conv_id``, ``part``, ``perspective``, ``text``, ``loss_spans`` (half-open, zero-based code point offsets),
    ``n_turns`` and ``n_loss_chars``. Dialogues longer than ``max_turns`` are split into parts, each rendered for the
    speakers in that part. ``system`` is not a participant and keeps its role; a part with only system turns is
    rendered once, with a null perspective and an empty mask.

    Rows are deduplicated. Ties on turn number are broken by speaker and text, and null turn numbers sort last. A null
    speaker becomes ``unknown``, null text becomes empty, and rows with a null ``conv_id`` form one dialogue. Texts
    are never truncated. Other columns are ignored, and empty input returns an empty result.
    """
    if max_turns < 1:
        raise ValueError("a part has at least one turn")
    participants = F.array_remove(F.array_distinct("turns.speaker"), SYSTEM)
    messages = F.transform(
        "turns", lambda turn: _format_message(turn, F.col("perspective"))
    )
    return (
        _group_dialogue_parts(turns, speaker_col, max_turns)
        .withColumn("perspective", F.explode_outer(participants))
        .select(
            "dialogue.conv_id",
            "part",
            "perspective",
            let(messages, _build_example).alias("example"),
        )
        .select("conv_id", "part", "perspective", "example.*")
    )
