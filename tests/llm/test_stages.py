from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from tapehouse.llm.stages import run_stages
from tapehouse.sources.filesystem import FileSystem
from tests.llm.corpus import write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Provide a runner whose stages each drop one document ID. It returns the executed stages' IDs and the remaining IDs."""
    write_tables(tmp_path, documents=[(n, "text") for n in range(5)], benchmark=[])

    def run_filter_stages(*doc_ids):
        executed = []

        def make_filter_stage(doc_id):
            def stage(spark, docs_df, data_dir):
                executed.append(doc_id)
                return docs_df.filter(col("doc_id") != doc_id)

            return f"without_{doc_id}", stage

        results = run_stages(
            spark,
            list(map(make_filter_stage, doc_ids)),
            str(tmp_path),
            str(tmp_path / "out"),
        )
        return executed, sorted(row.doc_id for row in results[-1].rows.collect())

    return run_filter_stages


def test_completed_stages_are_skipped(run):
    assert run(0, 1) == ([0, 1], [2, 3, 4])
    assert run(0, 1) == ([], [2, 3, 4])
    assert run(0, 1, 2) == ([2], [3, 4])


def test_stage_with_uncommitted_output_is_rerun(run):
    run(0)
    with patch.object(
        FileSystem, "publish", side_effect=OSError("made-up outage")
    ), pytest.raises(OSError):
        run(0, 1, 2)
    assert run(0, 1, 2) == ([1, 2], [3, 4])


def test_changed_stage_invalidates_downstream_stages(run):
    run(0, 1, 2)
    assert run(0, 3, 2) == ([3, 2], [1, 4])


def test_changed_input_invalidates_all_stages(run, tmp_path):
    run(0, 1)
    write_tables(tmp_path, benchmark=[(1, "a new item")])
    assert run(0, 1) == ([0, 1], [2, 3, 4])
    write_tables(tmp_path, documents=[(1, "text"), (7, "text")])
    assert run(0, 1) == ([0, 1], [7])


def test_input_column_can_shadow_file_metadata_column(spark, tmp_path):
    spark.createDataFrame([(1, "own")], ["doc_id", "_metadata"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    stages = [("all", lambda spark, docs_df, data_dir: docs_df)]
    (result,) = run_stages(
        spark, stages, str(tmp_path), str(tmp_path / "out"), side_tables=()
    )
    assert result.rows.collect() == [(1, "own")]
