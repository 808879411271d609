import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tapehouse.llm import language
from tapehouse.llm.language import (
    filter_known_languages,
    language_id,
    detect_language,
    learn_profiles,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    count_row_occurrences,
    write_tables,
    make_dataframe,
    generate_text,
    read_sample_rows,
)

ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "el": "αβγδεζηθ"}
LABELLED_DOCUMENTS = [
    (doc_id, generate_text(doc_id, 200, alphabet), lang)
    for doc_id, (lang, alphabet) in enumerate(list(ALPHABETS.items()) * 8)
]


def compute_reference_profile(texts):
    trigram_counts = Counter()
    for text in texts:
        code_points = [
            0,
            *(ord(char.lower()[0]) if char.isalpha() else 0 for char in text),
            0,
        ]
        trigram_counts.update(
            trigram
            for trigram in zip(code_points, code_points[1:], code_points[2:])
            if trigram[1]
        )
    vector = np.zeros(language.DIMENSIONS)
    for trigram, count in trigram_counts.items():
        first, second, third = map(language._letter_vector, trigram)
        vector += round(4 * math.sqrt(count)) * (
            np.roll(first, 2) * np.roll(second, 1) * third
        ).astype(float)
    return vector / np.linalg.norm(vector)


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    true_labels = {
        doc_id: lang for doc_id, _, lang in read_sample_rows(medium_dir, "documents")
    }
    result_rows = language_id(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in result_rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in result_rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in result_rows
                if row.held_out
            ]
        )
        >= 0.98
    )


def test_scores_match_cosine_similarity_of_reference_profiles(spark):
    docs_df = make_dataframe(spark, "documents", LABELLED_DOCUMENTS)
    profiles = {
        lang: compute_reference_profile(
            [text for _, text, label in LABELLED_DOCUMENTS if label == lang]
        )
        for lang in ALPHABETS
    }
    for text, lang, prediction in docs_df.select(
        "text", "lang", detect_language("text", learn_profiles(docs_df))
    ).collect():
        assert (prediction.lang_pred, prediction.score) == (
            lang,
            pytest.approx(compute_reference_profile([text]) @ profiles[lang]),
        )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (doc_id, text, "zz" if zlib.crc32(str(doc_id).encode()) % 4 == 2 else lang)
        for doc_id, text, lang in LABELLED_DOCUMENTS
    ]
    result_df = language_id(spark, write_tables(tmp_path, documents=rows))
    assert count_row_occurrences(result_df, "doc_id", "lang_pred") == Counter(
        (doc_id, lang) for doc_id, _, lang in LABELLED_DOCUMENTS
    )


def test_returns_one_prediction_per_edge_case_row(spark, tmp_path):
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (None, "abc"),
        (None, "abc"),
        (200, generate_text(1, 400_000, "αβγδ")),
    ]
    result_rows = language_id(
        spark, write_tables(tmp_path, documents=LABELLED_DOCUMENTS + edge_case_rows)
    ).collect()
    texts = {row[0]: row[1] or "" for row in LABELLED_DOCUMENTS + edge_case_rows}
    assert len(result_rows) == len(LABELLED_DOCUMENTS + edge_case_rows)
    for row in result_rows:
        assert (row.lang_pred == "und") == (
            not any(map(str.isalpha, texts[row.doc_id]))
        )
        assert 0 <= row.score <= 1 and row.n_letters == sum(
            map(str.isalpha, texts[row.doc_id])
        )


def test_predicts_undetermined_without_training_data(spark, tmp_path):
    assert language_id(spark, write_tables(tmp_path, documents=[])).count() == 0
    result_df = language_id(
        spark, write_tables(tmp_path, documents=[(1, "abc", None), (3, "123", "aa")])
    )
    assert count_row_occurrences(result_df, "lang_pred", "score") == {("und", 0.0): 2}


def test_filter_rejects_texts_without_letters_and_unknown_scripts(spark):
    unlabelled_rows = [
        (100, None),
        (101, "12 + 3"),
        (102, generate_text(1, 300, "бвгджзкл")),
        (103, "bad"),
    ]
    docs_df = make_dataframe(spark, "documents", LABELLED_DOCUMENTS + unlabelled_rows)
    filtered_df = filter_known_languages(docs_df, learn_profiles(docs_df))
    assert sorted(filtered_df.collect()) == sorted(
        row for row in docs_df.collect() if row.doc_id not in (100, 101, 102)
    )
