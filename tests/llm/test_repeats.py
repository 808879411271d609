import os
import random
import re
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapehouse.llm.arrays import flatten_bytes
from tapehouse.llm.repeats import remove_duplicate_substrings, repeated_passage_removal
from tapehouse.llm.run_index import RunLengthIndex
from tests.llm.corpus import (
    count_row_occurrences,
    replace_random_words,
    make_dataframe,
    generate_text,
    read_sample_rows,
    with_edge_case_rows,
)
from tests.plans import measured_work


def brute_force_remove_repeats(rows, window):
    """Yield the document ID, byte length, removed spans and remaining bytes for each row."""
    encoded = [(row[0], (row[1] or "").encode()) for row in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for pos in range(len(data) - window + 1):
            first_doc_ids.setdefault(data[pos : pos + window], doc_id)
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - window + 1 if doc_id is not None else 0):
            if first_doc_ids[data[pos : pos + window]] < doc_id:
                removal_mask[pos : pos + window] = b"\1" * window
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def removed(spark, rows, **options):
    deduplicated = remove_duplicate_substrings(
        make_dataframe(spark, "documents", rows), **options
    ).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in deduplicated
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("ab", min_size=1, max_size=12), min_size=1, max_size=6))
def test_matching_statistics_agree_with_naive_suffix_array(strings):
    text = "".join(f"{string}#" for string in strings) + "!"
    suffix_array = sorted(range(len(text)), key=lambda pos: text[pos:])
    pointers, lengths = RunLengthIndex(
        *flatten_bytes(pa.array(strings))
    ).matching_statistics(5)
    for prev_pos, pos in zip(suffix_array, suffix_array[1:]):
        if text[pos] != "#":
            common_prefix = os.path.commonprefix(
                [text[pos:].partition("#")[0], text[prev_pos:]]
            )
            assert (pointers[pos], lengths[pos]) == (
                prev_pos,
                min(len(common_prefix), 5),
            )


def test_index_of_repetitive_corpus_has_few_runs():
    text = generate_text(1, 100)
    assert RunLengthIndex(*flatten_bytes(pa.array([text] * 50))).n_runs <= len(text) + 3


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining in brute_force_remove_repeats(
            read_sample_rows(sample_dir, "documents"), 50
        )
    )
    result_df = repeated_passage_removal(spark, sample_dir)
    assert (
        count_row_occurrences(
            result_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
        )
        == expected
    )


def test_edge_cases_and_window_boundaries_match_brute_force(spark):
    line = generate_text(1, 30)[:50]
    long_text = generate_text(2, 60_000)
    texts = [
        line,
        line[:49],
        line[:25],
        line[25:],
        f"é{line}é",
        line + line,
        long_text,
        replace_random_words(long_text, 3, 20),
    ]
    texts += [
        "a" * 49,
        "a" * 3000,
        "a" * 50,
        "\0" * 70,
        "\0" * 60,
        "é" * 40,
        "è" + "é" * 25,
        generate_text(4, 20) * 3,
    ]
    rows = [*with_edge_case_rows(texts), (-5, generate_text(4, 20)), (2**62, line)]
    assert removed(spark, rows) == Counter(brute_force_remove_repeats(rows, 50))


def test_fragments_repeated_within_a_document_are_shuffled_once(spark, tmp_path):
    rows = [(1, "la " * 50_000), (2, f"{generate_text(1, 20)} {'la ' * 30}" * 100)]
    with measured_work(spark, tmp_path) as metrics:
        assert removed(spark, rows, crowded_from=100) == Counter(
            brute_force_remove_repeats(rows, 50)
        )
    assert metrics.rows_shuffled < 10_000


@pytest.mark.parametrize(("window", "crowded_from"), [(16, 4096), (16, 3), (35, 2)])
def test_random_texts_match_brute_force_across_small_shards(
    spark, tiny_batches, window, crowded_from
):
    rng = random.Random(window)
    blocks = ["".join(rng.choices("ab", k=rng.randint(1, window))) for _ in range(6)]
    rows = [
        (n, "".join(rng.choices(blocks, k=rng.randint(0, 9))))
        for n in rng.sample(range(999), 80)
    ]
    assert removed(spark, rows, window=window, crowded_from=crowded_from) == Counter(
        brute_force_remove_repeats(rows, window)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, "a" * 99)]])
def test_handles_empty_input_and_nulls(spark, rows):
    assert removed(spark, rows) == Counter(brute_force_remove_repeats(rows, 50))
