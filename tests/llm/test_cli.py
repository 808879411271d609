import pytest

from tapehouse.llm.cli import REPORTS, main
from tests.llm.corpus import count_row_occurrences, write_tables


def test_writes_full_report_and_applies_options(spark, tmp_path):
    corpus_dir = write_tables(tmp_path, documents=[(1, "one two"), (2, None)])
    output_dir = tmp_path / "out"
    cache_dir = tmp_path / "c"
    main(
        ["token_counts", corpus_dir, str(output_dir), "--cache-dir", str(cache_dir)],
        spark,
    )
    assert count_row_occurrences(
        spark.read.parquet(str(output_dir)), "doc_id", "n_tokens"
    ) == {(1, 2): 1, (2, 0): 1}
    assert spark.read.parquet(str(cache_dir)).count() == 2


def test_rejects_existing_output_directory(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(
            ["license_scan", write_tables(tmp_path, documents=[]), str(tmp_path)], spark
        )
    assert "already exists" in capsys.readouterr().err


def test_help_lists_every_report(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(report.__name__ in help_text for report in REPORTS)
