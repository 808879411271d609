"""Exact substring deduplication against earlier documents, using run-length indexes.

An index of the whole corpus would not fit in one task, so the corpus is sharded by content: texts are split into
`fragments`, and identical windows land in the same shard because they have the same anchor.

1. Count anchors to find the fragments whose anchor occurs in at least two texts. Only these can contain duplicates.
2. Shuffle those fragments by anchor. Each shard builds a `RunLengthIndex`, streams its matching
   statistics, and marks the windows whose long matches lead to a smaller `doc_id`.
3. Join the marked spans back to their documents and remove them.

Anchors are used only for partitioning; windows are compared by their bytes. Exact duplicate texts, identified by
SHA-256, are indexed only once. Fragments are deduplicated within each task before the shuffle, and the fragments
of a hot anchor are redistributed as single windows, so a frequent line cannot overload a shard.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnull,
    length,
    lit,
    sha2,
    size,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tapehouse.llm.fragments import MIN_WINDOW
from tapehouse.llm.repeat_steps import (
    FRAGMENT_SCHEMA,
    SPAN_SCHEMA,
    TEXT_KEY,
    TEXT_BYTES_PER_BUCKET,
    SubstringDedupSteps,
)
from tapehouse.llm.tables import (
    materialise,
    configure_executors,
    read_table,
    text_or_empty,
)
from tapehouse.operators.keys import broadcast_if_small, salted_left_join

WINDOW_BYTES = 50

_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_BYTES, crowded_from: int = 4096
) -> DataFrame:
    """Remove every `window`-byte substring of `text` that also occurs in a document with a smaller `doc_id`.

    Returns each row's `doc_id`, `n_bytes`, maximal `removed` byte ranges (end exclusive) and `kept` bytes, which
    may end mid-character. Windows never cross documents and are compared against the original input. Null text is
    treated as empty. Rows with the same id are not deduplicated against each other, and rows with a null id are
    neither modified nor matched against. `crowded_from` is the fragment count at which an anchor is treated as a hot
    key and split; it does not affect the result. Other columns are ignored, and empty input returns no rows.
    """
    if window < MIN_WINDOW:
        raise ValueError(f"The window must have at least {MIN_WINDOW} bytes")
    configure_executors(docs.sparkSession)
    text = text_or_empty().cast("binary")
    texts = docs.select(
        col("doc_id").cast("long"),
        text.alias("text"),
        xxhash64(text).alias("text_hash"),
    )
    eligible_texts = texts.where(col("doc_id").isNotNull() & (length("text") >= window))
    exact_duplicates, n_windows = _find_exact_duplicates(eligible_texts, window)
    steps = SubstringDedupSteps(
        window, crowded_from, n_buckets=1 + n_windows // TEXT_BYTES_PER_BUCKET
    )

    originals = eligible_texts.join(
        broadcast_if_small(exact_duplicates, exact_duplicates.count()),
        TEXT_KEY,
        "left_anti",
    )
    shards = _extract_fragments(
        eligible_texts, _find_recurring_anchors(originals, steps), steps
    ).repartition("anchor")
    spans = shards.sortWithinPartitions("anchor", "doc_id").mapInArrow(
        steps.mark_matches, from_arrow_schema(SPAN_SCHEMA)
    )

    all_spans = (
        materialise(spans, "marks").unionByName(exact_duplicates).repartition(*TEXT_KEY)
    )
    spans_by_text = all_spans.groupBy(*TEXT_KEY).agg(
        collect_list(struct("start", "end", "echo")).alias("marks")
    )
    return texts.join(spans_by_text, TEXT_KEY, "left").mapInArrow(
        steps.cut_out, _RESULT_SCHEMA
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed by 50-byte substring deduplication, with a digest of the remainder."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _find_exact_duplicates(texts: DataFrame, window: int) -> tuple[DataFrame, int]:
    """Return a full-length span for each text that also occurs under a smaller id, and the window count of all texts."""
    zero = lit(0).cast("long")
    span_columns = [
        zero.alias("start"),
        (zero + length("text") - window + 1).alias("end"),
        zero.alias("echo"),
    ]
    digest = unhex(sha2("text", 256)).alias("digest")
    digests = materialise(texts.select(*TEXT_KEY, *span_columns, digest), "digests")
    first_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    duplicates = salted_left_join(digests, first_ids, "digest", "doc_id").where(
        col("doc_id") > col("first")
    )
    return (
        materialise(duplicates.select(*SPAN_SCHEMA.names), "copies"),
        digests.agg(F.sum("end")).first()[0] or 0,
    )


def _sort_deterministically(texts: DataFrame) -> DataFrame:
    """Sort within partitions so retried tasks emit the same output, since map-side deduplication depends on row order."""
    return texts.sortWithinPartitions(*TEXT_KEY)


def _find_recurring_anchors(texts: DataFrame, steps: SubstringDedupSteps) -> DataFrame:
    """Return each recurring anchor's `tag` with every `doc_id` containing it, and each hot anchor's with a null `doc_id`."""
    buckets = (
        _sort_deterministically(texts)
        .mapInArrow(steps.sight_anchors, "bucket long, sightings binary")
        .groupBy("bucket")
    )
    return materialise(
        buckets.applyInArrow(
            lambda bucket: steps.count_anchors(bucket), "doc_id long, tag int"
        ),
        "anchors",
    )


def _extract_fragments(
    texts: DataFrame, anchor_tags: DataFrame, steps: SubstringDedupSteps
) -> DataFrame:
    """Join each text to its recurring and hot anchor tags, and extract the matching fragments."""
    hot_tags = (
        anchor_tags.where(isnull("doc_id"))
        .select("tag", col("tag").alias("crowded_tag"))
        .distinct()
    )
    recurring = (
        anchor_tags.dropna()
        .join(broadcast_if_small(hot_tags, hot_tags.count()), "tag", "left")
        .repartition("doc_id")
    )
    tags_by_document = recurring.groupBy("doc_id").agg(
        *(collect_list(name).alias(f"{name}s") for name in hot_tags.columns)
    )
    tagged_texts = texts.repartition("doc_id").join(tags_by_document, "doc_id")
    return _sort_deterministically(tagged_texts).mapInArrow(
        steps.cut_fragments, from_arrow_schema(FRAGMENT_SCHEMA)
    )
