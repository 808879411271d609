"""Tests for PII detection and redaction. All addresses, numbers and secrets are synthetic."""

import random
import re
from collections import Counter
from hashlib import sha256

from tapehouse.llm.pii import BootstrapConfig, find_pii, pii_spans, redact_pii
from tapehouse.llm.pii_mentions import find_mentions
from tests.llm.corpus import (
    count_row_occurrences,
    write_tables,
    make_dataframe,
    read_sample_rows,
    with_edge_case_rows,
)


def extract_digits(value):
    return [int(char) for char in value if char in "0123456789"]


def is_card(value):
    luhn_terms = [
        sum(divmod(digit * (1 + pos % 2), 10))
        for pos, digit in enumerate(extract_digits(value)[::-1])
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def compute_reference_digest(text):
    spans = sorted(
        (match.start(), priority, match.end(), kind)
        for priority, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
    return (
        *(sum(span[3] == kind for span in spans) for kind in REFERENCE_RULES),
        sha256(serialized.encode()).hexdigest(),
    )


def collect_learned_spans(spark, texts, **options):
    rows = find_pii(
        make_dataframe(spark, "documents", enumerate(texts)), **options
    ).collect()
    return {
        (span.kind, texts[doc_id][span.start : span.end])
        for doc_id, spans in rows
        for span in spans
        if not span.by_rule
    }


def test_rules_match_reference_regexes(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    parts = [*"@.+- ()a_\n🙂0", "a@b.c", "1.", "255.", "256", "0007.", "+1 555"]
    parts += ["4111 1111 1111 1111", "000000", "1.2.3.4"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3000)]
    rows = with_edge_case_rows(
        texts + [text for _, text, _ in read_sample_rows(sample_dir, "documents")]
    )
    result_df = pii_spans(spark, write_tables(tmp_path, documents=rows))
    expected = Counter(
        (doc_id, *compute_reference_digest(text)) for doc_id, text in rows
    )
    assert (
        count_row_occurrences(
            result_df, "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"
        )
        == expected
    )


def test_redaction_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "a" * 500_000 + "@",
        "1" * 500_000 + ".1",
        "+1" + " -" * 200_000,
        "é a@b.co " * 20_000,
    ]
    redacted = (
        redact_pii(make_dataframe(spark, "documents", enumerate(texts)))
        .select("doc_id", "text")
        .collect()
    )
    assert [text for _, text in sorted(redacted)] == [*texts[:3], "é [EMAIL] " * 20_000]


def test_bootstrapping_discovers_identifiers_iteratively(spark):
    seeds = [f"Ring me on +1 202 555 {n:04d} today" for n in range(400)]
    local_numbers = [f"555-{n:04d}" for n in range(20)]
    texts = seeds + [
        f"{prefix} {number}"
        for number in local_numbers
        for prefix in ("ring me on", "Her desk line:")
    ]
    texts += ["His desk line: 777-0001", "777-0001", "Part number 888-0002 is in stock"]
    first_iteration_spans = {("phone", number) for number in local_numbers}
    assert (
        collect_learned_spans(spark, texts, bootstrap=BootstrapConfig(max_iterations=1))
        == first_iteration_spans
    )
    assert collect_learned_spans(spark, texts) == first_iteration_spans | {
        ("phone", "777-0001")
    }


def test_duplicates_and_ambiguous_contexts_do_not_increase_confidence(spark):
    texts = ["write to a@b.co"] * 50 + [
        f"see the {value}" for n in range(30) for value in (f"a{n}@b.co", f"1.1.1.{n}")
    ]
    assert (
        collect_learned_spans(
            spark, [*texts, "write to room-12345", "see the model-12345"]
        )
        == set()
    )


def test_learns_from_custom_seeds_and_detects_secret_assignments(spark):
    texts = [f"patient file MRN-{n:05d} was" for n in range(13)] + [
        'token = "0123456789abcdef"',
        "token = 123456",
    ]
    seeds_df = spark.createDataFrame(
        [(f"MRN-{n:05d}", "record") for n in range(12)] + [(None, None)],
        ["value", "kind"],
    )
    expected = {("record", f"MRN-{n:05d}") for n in range(13)} | {
        ("secret", "0123456789abcdef")
    }
    assert collect_learned_spans(spark, texts, seeds=seeds_df) == expected


def test_redaction_changes_only_pii_spans(spark):
    redactions = {
        "🙂 a@b.co, é 10.0.0.1.": "🙂 [EMAIL], é [IP].",
        "x1.2.3.4@host.org!": "[EMAIL]!",
    }
    rows = with_edge_case_rows([*redactions, "nothing but 4111 1111 1111 1112"])
    expected_df = make_dataframe(
        spark,
        "documents",
        [(doc_id, redactions.get(text, text)) for doc_id, text in rows],
    )
    assert Counter(
        redact_pii(make_dataframe(spark, "documents", rows)).collect()
    ) == Counter(expected_df.collect())


def test_empty_table(spark, tmp_path):
    assert pii_spans(spark, write_tables(tmp_path, documents=[])).count() == 0


def test_plans_use_no_python_operators(spark, sample_dir, capsys):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    find_mentions(docs_df).explain()
    redact_pii(docs_df).explain()
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", capsys.readouterr().out)
