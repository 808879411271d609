"""Where texts mention something that is or may be an identifier, and in which words. Built-in functions only."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    concat,
    desc,
    forall,
    inline,
    isnotnull,
    left,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from tapehouse.llm.tables import document_key

SECRET = "secret"

_CONTEXT_CHARS = 64
_SECRET_CHARS = 16
_SECRET_KEYWORD = r"""(?:token|secret|passw(?:or)?d|(?:api|access|private)[ _-]?key)["']?\s*[=:]\s*["']?\z"""

_WORD, _GAP = r"\p{L}++", r"[^\p{L}\p{N}\n]{0,6}+"
_WORD_BEFORE = rf"(?<!\p{{L}}){_WORD}{_GAP}\z"
_WORDS_BEFORE = rf"(?<!\p{{L}}){_WORD}{_GAP}{_WORD}{_GAP}\z"
_WORD_AFTER = rf"\A{_GAP}{_WORD}"
_WORDS_AFTER = rf"\A{_GAP}{_WORD}{_GAP}{_WORD}"


class Detector(NamedTuple):
    """A pattern, a cheap test that rules most texts out, and the check that a match must pass."""

    kind: str | None
    pattern: str
    may_occur: Callable[[Column], Column]
    is_valid: Callable[[Column], Column] = isnotnull


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_valid_ipv4(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda part: part.rlike(r"^0*+(?:1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])$"),
    )


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (1 + place % 2)
        return weighted - when(weighted > 9, 9).otherwise(0)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    return when(
        length(_extract_digits(value)).between(12, 19),
        aggregate(terms, lit(0), lambda a, b: a + b) % 10 == 0,
    )


# The repeats are possessive, and an address only starts where a run of its characters does. That finds the
# same matches as the plain patterns, in linear time and without a deep stack.
RULES = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda text: text.contains("@"),
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda text: text.rlike(r"[0-9]\.[0-9]"),
        _is_valid_ipv4,
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        lambda text: text.rlike(r"[0-9](?:[ -]?[0-9]){11}"),
        _is_valid_card_number,
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: text.contains("+"),
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
)

# Any token of six or more characters that holds a digit may be an identifier.
_CANDIDATE_DETECTOR = Detector(
    None,
    r"(?<![\w.%+@/-])[A-Za-z_.%+@/-]*+[0-9](?:[.%+@/-]*+\w)*+",
    lambda text: text.rlike("[0-9]"),
    lambda value: length(value) >= 6,
)


def find_mentions(docs: DataFrame) -> DataFrame:
    """The rules' valid matches in each distinct `document`, and the candidate tokens that overlap none of them.

    Returns the `value`, its `start` and `end` in code points and in bytes, the lexical `patterns` around it,
    and `by_rule`. `kind` is the rule's, 'secret' for a long candidate assigned to a name like `token`, or null.
    """
    matches = (
        _detect_matches(docs)
        .repartition("document")
        .dropDuplicates(["document", "rule", "number"])
    )
    so_far = Window.partitionBy("document", "rule").orderBy("number")
    placed = matches.withColumns(
        {"end": F.sum("chars").over(so_far), "byte_end": F.sum("bytes").over(so_far)}
    )

    value, rule = col("value"), col("rule")
    checks = (
        when(rule.eqNullSafe(detector.kind), detector.is_valid(value))
        for detector in (*RULES, _CANDIDATE_DETECTOR)
    )
    is_secret = (length(value) >= _SECRET_CHARS) & col("before").rlike(_SECRET_KEYWORD)
    valid = placed.filter(coalesce(*checks)).select(
        "document",
        "value",
        coalesce(rule, when(is_secret, SECRET)).alias("kind"),
        rule.isNotNull().alias("by_rule"),
        (col("end") - length(value)).alias("start"),
        "end",
        (col("byte_end") - octet_length(value)).alias("byte_start"),
        "byte_end",
        _context_patterns(col("before"), col("after")).alias("patterns"),
    )
    return _drop_overlapping_candidates(valid)


def _detect_matches(docs: DataFrame) -> DataFrame:
    """Each detector's matches by `number`, with their context and their distance from the previous match's end."""
    text = col("text")

    def split_by(detector: Detector) -> Column:
        values = regexp_extract_all(text, lit(detector.pattern), 0)
        gaps = split(text, detector.pattern)
        found = struct(
            lit(detector.kind).cast("string").alias("rule"),
            values.alias("value"),
            gaps.alias("gap"),
        )
        return when(detector.may_occur(text), found)

    keyed = docs.filter(text.rlike("[0-9@]")).select(
        document_key().alias("document"), "text"
    )
    found = keyed.select(
        "document", inline(array(*map(split_by, (*RULES, _CANDIDATE_DETECTOR))))
    )
    zipped = arrays_zip(
        "value", "gap", F.slice("gap", 2, size("value")).alias("next_gap")
    )
    matches = found.select(
        "document", "rule", posexplode(zipped).alias("number", "match")
    )
    return matches.filter(col("match.value").isNotNull()).select(
        "document",
        "rule",
        "number",
        "match.value",
        (length("match.gap") + length("match.value")).alias("chars"),
        (octet_length("match.gap") + octet_length("match.value")).alias("bytes"),
        lower(right("match.gap", lit(_CONTEXT_CHARS))).alias("before"),
        lower(left("match.next_gap", lit(_CONTEXT_CHARS))).alias("after"),
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """The one or two words on either side, with <> in the mention's place: 'call <>', 'me at <>', 'at <> or'."""
    one_before, two_before = (
        regexp_substr(before, lit(words)) for words in (_WORD_BEFORE, _WORDS_BEFORE)
    )
    one_after, two_after = (
        regexp_substr(after, lit(words)) for words in (_WORD_AFTER, _WORDS_AFTER)
    )
    slot = lit("<>")
    shapes = [
        (one_before, slot),
        (two_before, slot),
        (one_before, slot, one_after),
        (slot, two_after),
    ]
    return array_compact(array(*(concat(*shape) for shape in shapes)))


def _drop_overlapping_candidates(mentions: DataFrame) -> DataFrame:
    in_document = Window.partitionBy("document")
    by_rule = col("by_rule")
    last_end = F.max(when(by_rule, col("end"))).over(in_document.orderBy("start"))
    next_start = F.min(when(by_rule, col("start"))).over(
        in_document.orderBy(desc("start"))
    )
    overlaps = ((last_end > col("start")) | (next_start < col("end"))).eqNullSafe(True)
    return (
        mentions.withColumn("overlaps", overlaps)
        .filter(by_rule | ~col("overlaps"))
        .drop("overlaps")
    )
