import random
import re
from collections import Counter

from tapehouse.llm.license_templates import NOTICES, Template
from tapehouse.llm.licenses import license_scan, scan_licenses
from tests.llm.corpus import (
    count_row_occurrences,
    write_tables,
    make_dataframe,
    generate_text,
    read_sample_rows,
    with_edge_case_rows,
)

LICENSE_NAMES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}


def run_reference_scan(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (pos, label)
        for label, name in LICENSE_NAMES.items()
        for pos in range(len(words))
        if words[pos : pos + len(name)] == name
    ]
    starts = [pos for pos, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def collect_notices(spark, texts, **options):
    notices_df = scan_licenses(
        make_dataframe(spark, "documents", enumerate(texts)), **options
    ).select("doc_id", "notices")
    return [list(map(tuple, notices)) for _, notices in sorted(notices_df.collect())]


def test_license_name_detection_matches_reference_scan(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    parts = [
        "MIT ",
        "mİt ",
        "License",
        "license.",
        "Apache_",
        "general public\n",
        "é",
        " ",
        " ",
        "1",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(1000)]
    texts += [text for _, text, _ in read_sample_rows(sample_dir, "documents")]
    rows = with_edge_case_rows(
        [*texts, generate_text(1, 200_000) + " under the MIT license" * 5000]
    )
    result_df = license_scan(spark, write_tables(tmp_path, documents=rows))
    expected = Counter((doc_id, *run_reference_scan(text)) for doc_id, text in rows)
    assert (
        count_row_occurrences(
            result_df,
            "doc_id",
            "n_words",
            "n_base",
            "first_word",
            "last_word",
            "base_labels",
        )
        == expected
    )


def test_each_notice_matches_only_its_own_label(spark):
    actual = collect_notices(
        spark,
        [
            f"{generate_text(1, 7)}. {notice.text.upper()}. {generate_text(2, 9)}"
            for notice in NOTICES
        ],
    )
    assert [{span[2:] for span in spans} for spans in actual] == [
        {(notice.label, 1.0)} for notice in NOTICES
    ]


def test_diagonal_voting_tolerates_small_edits(spark):
    words = [f"w{n}" for n in range(20)]
    variants = [
        ["x", *words[:10], "a", "b", *words[10:]],
        words[:8] + words[11:],
        [*words[:10], "other", *words[11:]],
        words + words,
        words[:10] + ["far"] * 5 + words[10:],
        words[10:] + words[:10],
        words[:14],
    ]
    assert collect_notices(
        spark, map(" ".join, variants), notices=[Template("own", " ".join(words))]
    ) == [
        [(1, 23, "own", 20 / 22)],
        [(0, 17, "own", 17 / 20)],
        [(0, 20, "own", 19 / 20)],
        [(0, 20, "own", 1.0), (20, 40, "own", 1.0)],
        [],
        [],
        [],
    ]


def test_report_combines_notice_and_license_name_labels(spark, tmp_path):
    rows = [
        (1, "MIT license. Licensed under CC BY-NC 4.0."),
        (None, "All rights reserved."),
        (3, "A license to grow"),
    ]
    result_df = license_scan(spark, write_tables(tmp_path, documents=rows + rows))
    expected = [
        (1, "mit", "cc-by-nc,mit", 1.0),
        (None, "", "proprietary", 1.0),
        (3, "", "", 0.0),
    ]
    assert count_row_occurrences(
        result_df, "doc_id", "base_labels", "labels", "score"
    ) == Counter(expected * 2)


def test_handles_empty_table_and_uses_no_python_operators(spark, tmp_path, capsys):
    result_df = license_scan(spark, write_tables(tmp_path, documents=[]))
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", capsys.readouterr().out)
    assert result_df.count() == 0
