"""License detection by diagonal voting, using only Spark built-in functions.

Each word trigram in a document is hashed and joined to its occurrences in the templates. A match at document
position p and template position t votes for the diagonal p - t. An unmodified notice puts all its votes on one
diagonal, and each inserted or deleted word shifts the remaining votes to an adjacent one, so nearby diagonals
are merged into bands. Each band is then verified by chaining its matches in order.

Only the matches are shuffled, never the document text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from tapehouse.llm.license_templates import LICENSE_NAMES, NOTICES, Template
from tapehouse.llm.tables import document_key, read_table, text_or_empty
from tapehouse.operators.keys import broadcast_if_small

NGRAM_SIZE = 3

# After lowercasing A-Z, a word is a sequence of a-z, digits and non-ASCII characters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TEMPLATE_MATCH_KEYS = ["document", "template", "label", "template_words"]


def scan_licenses(
    docs: DataFrame,
    names: Sequence[Template] = LICENSE_NAMES,
    notices: Sequence[Template] = NOTICES,
    min_score: float = 0.75,
    max_drift: int = 4,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, and the `names` and `notices` in its full `text`, sorted by position.

    A name is (start, label) and must match word for word. A notice is (start, end, label, score), as returned by
    `find_notices`. Positions are zero-based word offsets. Null text has no words. Each input row produces one output
    row, regardless of its id. Other columns are ignored, and empty input returns no rows.
    """
    notice_matches = find_notices(docs, notices, min_score, max_drift)
    notices_by_document = notice_matches.groupBy("document").agg(
        sort_array(collect_list(struct("start", "end", "label", "score"))).alias(
            "notices"
        )
    )
    name_matches = _with_words(docs).select(
        "document",
        size("words").cast("long").alias("n_words"),
        _find_name_positions(names, col("words")).alias("names"),
    )
    return name_matches.join(notices_by_document, "document", "left").select(
        "document.doc_id",
        "n_words",
        "names",
        coalesce("notices", array()).alias("notices"),
    )


def find_notices(
    docs: DataFrame,
    notices: Sequence[Template] = NOTICES,
    min_score: float = 0.75,
    max_drift: int = 4,
) -> DataFrame:
    """Return one row per notice in each distinct `document`: `label`, word range [`start`, `end`) and `score`.

    The score is the number of template words matched in order, divided by the length of the template or the
    span, whichever is longer. A single edit may insert or delete up to `max_drift` words. Among overlapping
    notices, only the highest-scoring ones are kept. Templates shorter than three words never match.
    """
    hits = _match_ngrams(_with_words(docs), notices)
    votes = hits.groupBy(
        *_TEMPLATE_MATCH_KEYS, (col("at") - col("template_at")).alias("diagonal")
    ).agg(collect_set(struct("at", "template_at")).alias("hits"))
    bands = _merge_diagonals(votes.repartition("document"), max_drift)
    chains = bands.select(
        *_TEMPLATE_MATCH_KEYS, inline(array(_chain_ordered_hits(col("hits"))))
    )
    end = col("at") + NGRAM_SIZE
    score = col("matched") / greatest("template_words", end - col("start"))
    spans = chains.select(
        "document", "label", "start", end.alias("end"), score.alias("score")
    )
    return _resolve_overlapping_spans(spans.filter(col("score") >= min_score))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the licenses each document names or quotes. The score is the best notice score, or 1 for a name match."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("names").cast("long").alias("n_base"),
        array_min("names.start").cast("long").alias("first_word"),
        array_max("names.start").cast("long").alias("last_word"),
        format_labels(col("names.label")).alias("base_labels"),
        format_labels(concat("names.label", "notices.label")).alias("labels"),
        greatest(array_max("notices.score"), (size("names") > 0).cast("double")).alias(
            "score"
        ),
    )


def _words(text: Column) -> Column:
    return array_remove(
        split(translate(text, _UPPER_CASE, _UPPER_CASE.lower()), _SEPARATORS), ""
    )


def _with_words(docs: DataFrame) -> DataFrame:
    """Tokenize each document. The explode stops the optimizer from repeating the split for each use of `words`."""
    return docs.select(
        document_key().alias("document"),
        explode(array(_words(text_or_empty()))).alias("words"),
    )


def _find_name_positions(names: Sequence[Template], words: Column) -> Column:
    def match_name(name: Template) -> Column:
        phrase = _words(lit(name.text))
        starts = transform(words, lambda word, pos: when(word == get(phrase, 0), pos))
        matches = F.filter(
            starts, lambda pos: F.slice(words, pos + 1, size(phrase)) == phrase
        )
        labelled = transform(
            matches,
            lambda pos: struct(pos.alias("start"), lit(name.label).alias("label")),
        )
        return when(
            array_contains(words, try_element_at(phrase, lit(-1))), labelled
        ).otherwise(array())

    empty_matches = array().cast("array<struct<start: int, label: string>>")
    return sort_array(concat(empty_matches, *map(match_name, names)))


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Explode `words` into one row per n-gram, with its start position, words and hash."""
    exploded = df.select("*", posexplode("words").alias("at", "word_0"))
    next_words = {
        f"word_{offset}": get("words", col("at") + offset)
        for offset in range(1, NGRAM_SIZE)
    }
    ngrams = exploded.filter(col("at") + NGRAM_SIZE <= size("words")).withColumns(
        next_words
    )
    return ngrams.withColumn("gram", xxhash64("word_0", *next_words)).drop("words")


def _match_ngrams(docs: DataFrame, notices: Sequence[Template]) -> DataFrame:
    """Join document n-grams to template n-grams. The join key includes the words to rule out hash collisions."""
    notice_array = array(
        *(struct(lit(notice.label), lit(notice.text)) for notice in notices)
    )
    templates = docs.sparkSession.range(1).select(
        posexplode(
            notice_array.cast("array<struct<label: string, text: string>>")
        ).alias("template", "notice")
    )
    tokenized = templates.select(
        "template", "notice.label", _words(col("notice.text")).alias("words")
    )
    template_ngrams = _explode_ngrams(
        tokenized.withColumn("template_words", size("words"))
    ).withColumnRenamed("at", "template_at")
    max_template_ngrams = sum(len(notice.text) for notice in notices)
    join_keys = ["gram", *(f"word_{offset}" for offset in range(NGRAM_SIZE))]
    return _explode_ngrams(docs).join(
        broadcast_if_small(template_ngrams, max_template_ngrams), join_keys
    )


def _merge_diagonals(votes: DataFrame, max_drift: int) -> DataFrame:
    diagonal_window = Window.partitionBy("document", "template").orderBy("diagonal")
    with_gaps = votes.withColumn(
        "is_apart", col("diagonal") - lag("diagonal").over(diagonal_window) > max_drift
    )
    banded = with_gaps.withColumn("band", count_if("is_apart").over(diagonal_window))
    return banded.groupBy(*_TEMPLATE_MATCH_KEYS, "band").agg(
        sort_array(flatten(collect_list("hits"))).alias("hits")
    )


def _chain_ordered_hits(hits: Column) -> Column:
    """Chain the hits that advance in both texts. Return the chain's `start`, last hit and `matched` word count."""

    def make_chain(start: Column, hit: Column, matched: Column) -> Column:
        positions = [hit[name].alias(name) for name in ("at", "template_at")]
        return struct(start.alias("start"), *positions, matched.alias("matched"))

    def extend_chain(acc: Column, hit: Column) -> Column:
        gain = least(
            hit["at"] - acc["at"],
            hit["template_at"] - acc["template_at"],
            lit(NGRAM_SIZE),
        )
        return when(
            gain > 0, make_chain(acc["start"], hit, acc["matched"] + gain)
        ).otherwise(acc)

    return aggregate(
        hits, make_chain(hits[0]["at"], hits[0], lit(NGRAM_SIZE)), extend_chain
    )


def _resolve_overlapping_spans(spans: DataFrame) -> DataFrame:
    span_window = Window.partitionBy("document").orderBy(
        "start", "end", "label", "score"
    )
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gaps = spans.withColumn("is_apart", col("start") >= max_previous_end)
    clusters = with_gaps.withColumn("cluster", count_if("is_apart").over(span_window))
    with_best_score = clusters.withColumn(
        "best", F.max("score").over(Window.partitionBy("document", "cluster"))
    )
    return with_best_score.filter(col("score") == col("best")).select(*spans.columns)
