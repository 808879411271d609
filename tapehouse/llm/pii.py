"""PII detection and redaction by bootstrapped contextual extraction, using only Spark built-in functions.

See Agichtein and Gravano, "Snowball" (2000). Rules detect the seeds: e-mail and IP addresses, card and phone
numbers, and secrets in assignments. Mentions and their context words form a graph of patterns and instances. A
pattern's confidence is derived from the instances it matches, and a high-confidence pattern propagates its kind to
unlabelled instances, such as a phone number without a country code. These support further patterns in the
next iteration. Once an instance is identified, all its mentions are reported.

The graph is built from the whole corpus but contains only mentions, so it is much smaller than the text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    format_string,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from tapehouse.llm.pii_mentions import RULES, find_mentions
from tapehouse.llm.tables import document_key, materialise, read_table
from tapehouse.operators.keys import salted_left_join

RULE_KINDS = [rule.kind for rule in RULES]


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that control when a context pattern is trusted.

    A pattern's confidence is the summed confidence of its instances of one kind, divided by
    (known instance count + `unknown_weight` * unknown instance count + `prior`). With the defaults, a
    pattern needs nine distinct seeds of one kind before it can label new instances.
    """

    min_confidence: float = 0.8
    unknown_weight: float = 0.25
    prior: float = 2.0
    max_iterations: int = 5


def find_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return each row's `doc_id` and the PII `spans` in its full `text`, sorted by start offset.

    A span is (start, end, kind, by_rule, confidence), with code point offsets and an exclusive end. Spans of different
    kinds may overlap. `seeds` (`value`, `kind`) adds known identifiers of any kind. Null or empty text has no spans.
    Each input row produces one output row, regardless of its id, and duplicates do not increase a pattern's support.
    Other columns are ignored, and empty input returns no rows.
    """
    output_fields = ("start", "end", "kind", "by_rule", "confidence")
    spans = transform(
        "spans",
        lambda span: struct(*(span[name].alias(name) for name in output_fields)),
    )
    with_spans = docs.select(document_key().alias("document")).join(
        _find_spans(docs, seeds, bootstrap), "document", "left"
    )
    return with_spans.select("document.doc_id", coalesce(spans, array()).alias("spans"))


def redact_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace each `find_pii` span in `text` with a tag such as [EMAIL], preserving all rows and columns of `docs`.

    Overlapping spans use the first span's tag. Text without spans, including null text, is unchanged.
    """
    doc_spans = _find_spans(docs, seeds, bootstrap)
    redacted = transform(
        array(col("text").cast("binary")),
        lambda text: _redact_spans(text, doc_spans["spans"]),
    )[0]
    text = when(doc_spans["spans"].isNull(), col("text")).otherwise(redacted)
    columns = (
        text.alias("text") if name == "text" else docs[f"`{name}`"]
        for name in docs.columns
    )
    return docs.join(doc_spans, document_key() == doc_spans["document"], "left").select(
        *columns
    )


def learn_identifiers(
    mentions: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return the `value`, `kind` and `confidence` of every seed and every identifier learned from the mentions."""
    labelled = mentions.select("value", "kind")
    if seeds is not None:
        labelled = labelled.unionByName(seeds.select("value", "kind"))
    seed_identifiers = (
        labelled.dropna()
        .groupBy("value")
        .agg(F.min("kind").alias("kind"), lit(1.0).alias("confidence"))
    )
    identifiers = materialise(seed_identifiers, "identifiers")
    edges = materialise(
        mentions.select(explode("patterns").alias("pattern"), "value").distinct(),
        "patterns",
    )
    for _ in range(bootstrap.max_iterations):
        graph = salted_left_join(edges, identifiers, "value", "pattern")
        unlabelled = graph.filter(col("kind").isNull()).select("pattern", "value")
        candidates = salted_left_join(
            unlabelled, select_trusted_patterns(graph, bootstrap), "pattern", "value"
        ).dropna()
        best_labels = candidates.groupBy("value").agg(
            F.max(struct("confidence", "kind")).alias("best")
        )
        new_identifiers = materialise(
            best_labels.select("value", "best.*"), "identifiers"
        )
        if new_identifiers.isEmpty():
            break
        identifiers = identifiers.unionByName(new_identifiers)
    return identifiers


def select_trusted_patterns(
    graph: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Score patterns from their instance edges. Return `pattern`, `kind` and `confidence` for those meeting the threshold."""
    kind = col("kind")
    support_by_kind = graph.groupBy("pattern", "kind").agg(
        F.sum("confidence").alias("support"), count("*").alias("n")
    )
    scored = support_by_kind.groupBy("pattern").agg(
        F.max(struct("support", "kind")).alias("best"),
        F.sum(
            col("n") * when(kind.isNull(), bootstrap.unknown_weight).otherwise(1.0)
        ).alias("weight"),
    )
    confidence = col("best.support") / (col("weight") + bootstrap.prior)
    trusted = scored.filter(confidence >= bootstrap.min_confidence)
    return trusted.select("pattern", "best.kind", confidence.alias("confidence"))


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's rule match counts by kind, a digest of those matches, and all spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def count_rule_matches(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: span["by_rule"])
    return find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_rule_matches, RULE_KINDS),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size("spans").cast("long").alias("n_spans"),
    )


def _find_spans(
    docs: DataFrame, seeds: DataFrame | None, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return sorted `spans` for each distinct `document` with PII. `covered` is the maximum `byte_end` of earlier spans."""
    mentions = materialise(find_mentions(docs), "mentions")
    identifiers = learn_identifiers(mentions, seeds, bootstrap)
    labelled = mentions.filter(col("kind").isNotNull()).withColumn(
        "confidence", lit(1.0)
    )
    inferred = salted_left_join(
        mentions.filter(col("kind").isNull()).drop("kind"),
        identifiers,
        "value",
        "document",
    )
    spans = labelled.unionByName(inferred.filter(col("kind").isNotNull()))

    rank = array_position(lit(RULE_KINDS), col("kind")).alias("rank")
    preceding_window = (
        Window.partitionBy("document")
        .orderBy("start", rank)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_coverage = spans.withColumn(
        "covered", coalesce(F.max("byte_end").over(preceding_window), lit(0))
    )
    span = struct(
        "start",
        rank,
        "end",
        "kind",
        "by_rule",
        "confidence",
        "byte_start",
        "byte_end",
        "covered",
    )
    return with_coverage.groupBy("document").agg(
        sort_array(collect_list(span)).alias("spans")
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with tags. `text` is binary because slicing by code point would rescan it for every span."""

    def slice_text(start: Column, end: Column) -> Column:
        return substring(text, (start + 1).cast("int"), (end - start).cast("int")).cast(
            "string"
        )

    def redact_segment(span: Column) -> Column:
        tagged = concat(
            slice_text(span["covered"], span["byte_start"]),
            format_string("[%S]", span["kind"]),
        )
        return when(span["byte_start"] >= span["covered"], tagged)

    suffix = slice_text(array_max(spans["byte_end"]), length(text))
    return concat(array_join(transform(spans, redact_segment), ""), suffix)
