"""Format chat logs as training text, dropping conversations that are prefixes of longer ones.

A service that logs the full history with every request stores each conversation once per turn. To deduplicate
these snapshots, each turn gets a rolling hash of the conversation prefix ending at that turn. An anti-join then
removes conversations whose final hash matches a non-final hash of another. Deduplication shuffles only digests;
the text is shuffled once, for rendering.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    floor,
    greatest,
    lead,
    length,
    lit,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tapehouse.llm.tables import read_table, text_or_empty

UNKNOWN_ROLE = "unknown"
TURNS_PER_PART = 4096

# A rolling hash has two independent 64-bit lanes.
_HASH_LANES = ("high", "low")
_PART_KEYS = ["conv_id", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters around a turn's role and text, and the role to train on. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Deduplicate and render conversations from (`conv_id`, `turn`, `role`, `text`) rows.

    A conversation is dropped if its ordered roles and texts are a prefix of a longer one. Among exact duplicates,
    the smallest id is kept and `n_copies` counts the copies. Returns `conv_id`, `part`, `n_turns`, `n_copies`,
    `text` and `trained_spans`, the end-exclusive code-point ranges of the trained role's texts.

    Conversations are split into one row per `turns_per_part` turn numbers, so none has to fit in a single task.
    Concatenating the parts in order gives the full text. Duplicate rows count once. Distinct rows with the same
    turn number are ordered by digest, and a null turn sorts last in part 0. A null role becomes 'unknown' and null
    text is treated as empty. Rows with a null `conv_id` are dropped. Other columns are ignored, and empty input
    returns no rows.
    """
    role = coalesce("role", lit(UNKNOWN_ROLE))
    text = text_or_empty()
    keyed_turns = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        greatest(floor(col("turn") / turns_per_part), lit(0)).alias("part"),
        struct(
            col("turn").isNull().alias("is_unnumbered"),
            "turn",
            unhex(sha2(concat(sha2(role, 256), text), 256)).alias("digest"),
        ).alias("place"),
        role.alias("role"),
        text.alias("text"),
    )
    retained_turns = keyed_turns.join(
        _find_maximal_parts(keyed_turns.select(*_PART_KEYS, "place").distinct()),
        _PART_KEYS,
    )
    parts = retained_turns.groupBy(*_PART_KEYS, "n_copies").agg(
        sort_array(collect_set(struct("place", "role", "text"))).alias("turns")
    )
    rendered_turns = transform("turns", lambda turn: _render_turn(turn, template))
    return parts.select(
        *_PART_KEYS,
        size("turns").cast("long").alias("n_turns"),
        "n_copies",
        array_join(rendered_turns, "").alias("text"),
        _trainable_spans(col("turns"), template).alias("trained_spans"),
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render deduplicated conversations in ChatML, with the spans of the assistant's messages."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def _find_maximal_parts(turn_keys: DataFrame) -> DataFrame:
    """Return the part keys and `n_copies` of the conversations left after exact and prefix deduplication."""
    prefix_hashes = _compute_prefix_hashes(turn_keys)
    by_final_hash = prefix_hashes.filter("is_last").groupBy(*_HASH_LANES)
    distinct_convs = by_final_hash.agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    proper_prefixes = (
        prefix_hashes.filter(~col("is_last")).select(*_HASH_LANES).distinct()
    )
    maximal_convs = distinct_convs.join(
        proper_prefixes, list(_HASH_LANES), "left_anti"
    ).drop(*_HASH_LANES)
    return turn_keys.select(*_PART_KEYS).distinct().join(maximal_convs, "conv_id")


def _compute_prefix_hashes(turn_keys: DataFrame) -> DataFrame:
    """Return the cumulative XOR of position-keyed turn hashes at each turn, with an `is_last` flag.

    One window accumulates the hash within each part, and a second carries it across parts.
    """
    part_window = Window.partitionBy(*_PART_KEYS).orderBy("place")
    position = row_number().over(part_window)
    turn_hashes = turn_keys.withColumns(
        {
            lane: xxhash64(lit(lane), "part", position, "place.digest")
            for lane in _HASH_LANES
        }
    )

    conv_window = Window.partitionBy("conv_id").orderBy("part")
    preceding_window = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    part_hashes = turn_hashes.groupBy(*_PART_KEYS).agg(
        *(bit_xor(lane).alias(lane) for lane in _HASH_LANES)
    )
    carried_hashes = part_hashes.select(
        *_PART_KEYS,
        lead("part").over(conv_window).isNull().alias("is_last_part"),
        *(
            coalesce(bit_xor(lane).over(preceding_window), lit(0)).alias(
                f"carried_{lane}"
            )
            for lane in _HASH_LANES
        ),
    )

    cumulative_window = part_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return turn_hashes.join(carried_hashes, _PART_KEYS).select(
        "conv_id",
        (col("is_last_part") & lead("part").over(part_window).isNull()).alias(
            "is_last"
        ),
        *(
            bit_xor(lane)
            .over(cumulative_window)
            .bitwiseXOR(col(f"carried_{lane}"))
            .alias(lane)
            for lane in _HASH_LANES
        ),
    )


def _render_header(turn: Column, template: ChatTemplate) -> Column:
    return concat(lit(template.before_role), turn["role"], lit(template.after_role))


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    return concat(
        _render_header(turn, template), turn["text"], lit(template.after_text)
    )


def _trainable_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(_render_header(turn, template))
        end = start + length(turn["text"])
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == template.trained_role, extended_spans).otherwise(
            acc["spans"]
        )
        return struct(
            (end + len(template.after_text)).alias("length"), spans.alias("spans")
        )

    initial = struct(lit(0), array()).cast(
        "struct<length: long, spans: array<struct<start: long, end: long>>>"
    )
    return aggregate(turns, initial, accumulate_spans)["spans"]
