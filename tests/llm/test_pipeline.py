import os
from pathlib import Path

from tokenizers import Tokenizer

import corpus_pipeline
from tapehouse.llm.bpe import WORD_TOKENIZER
from tapehouse.llm.tables import materialise, read_table
from tests.llm.corpus import replace_random_words, write_tables, generate_text


def test_each_stage_takes_effect_and_clean_documents_pass(spark, tmp_path):
    benchmark_text = generate_text(100, 30)
    original = generate_text(1, 200)
    # The email address is synthetic.
    texts = [
        original,
        replace_random_words(original, 1, 1),
        original,
        f"{generate_text(2, 80)} {benchmark_text}",
        f"{generate_text(3, 50)} ab@cd.ef",
        None,
    ]
    rows = [
        (n, text, "aa")
        for n, text in enumerate([*texts, "", "123", generate_text(4, 40)])
    ]
    rows += [rows[-1], (None, generate_text(5, 40), None)]
    data_dir = write_tables(tmp_path, documents=rows, benchmark=[(1, benchmark_text)])

    docs_df, ids_per_stage = read_table(spark, data_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df, previous_df = (
            materialise(stage(spark, docs_df, data_dir), name),
            docs_df,
        )
        assert docs_df.dtypes == previous_df.dtypes
        ids_per_stage.append(
            [row.doc_id for row in docs_df.orderBy("doc_id").collect()]
        )
    assert ids_per_stage == [
        [None, 0, 1, 2, 3, 4, 8, 8],
        [None, 0, 3, 4, 8],
        [None, 0, 4, 8],
        [None, 0, 4, 8],
    ]

    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / WORD_TOKENIZER)
    )
    expected_texts = {
        None: generate_text(5, 40),
        0: original,
        4: f"{generate_text(3, 50)} [EMAIL]",
        8: generate_text(4, 40),
    }
    actual = {
        row.doc_id: row.token_ids
        for row in corpus_pipeline.run(spark, data_dir).collect()
    }
    assert actual == {
        doc_id: tokenizer.encode(text).ids for doc_id, text in expected_texts.items()
    }


def test_redaction_updates_character_count(spark, sample_dir):
    redacted = corpus_pipeline.redact(
        spark, read_table(spark, sample_dir, "documents"), sample_dir
    ).collect()
    assert any("[EMAIL]" in row.text for row in redacted)
    assert all(row.n_chars == len(row.text) for row in redacted)


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(tmp_path, documents=[], benchmark=[])
        ).count()
        == 0
    )


def test_cli_prints_row_count_and_output_path_per_stage(spark, tmp_path, capsys):
    benchmark_text = generate_text(100, 30)
    rows = [
        (n, text, "aa")
        for n, text in enumerate(
            [
                generate_text(1, 80),
                generate_text(1, 80),
                f"{generate_text(2, 80)} {benchmark_text}",
                None,
            ]
        )
    ]
    corpus_pipeline.main(
        [
            write_tables(tmp_path, documents=rows, benchmark=[(1, benchmark_text)]),
            str(tmp_path / "out"),
        ],
        spark,
    )
    names, counts, output_dirs = zip(
        *(line.split("\t") for line in capsys.readouterr().out.splitlines())
    )
    assert names == tuple(name for name, _ in corpus_pipeline.STAGES)
    assert counts == ("3", "2", "1", "1", "1")
    assert [row.doc_id for row in spark.read.parquet(output_dirs[-1]).collect()] == [0]
