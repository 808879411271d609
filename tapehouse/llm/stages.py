"""Run corpus stages sequentially with checkpoints, so an interrupted run resumes after its last completed stage.

Each stage attempt writes to a new directory and commits it by creating an empty marker file last. The directory
name includes a fingerprint of the stage's input, so a checkpoint is never reused for different input. Nothing is
overwritten or deleted.
"""

import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from tapehouse.llm.tables import read_table, write_table
from tapehouse.sources.filesystem import FileSystem

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_MARKER = "_PUBLISHED"


class StageResult(NamedTuple):
    """A stage's output DataFrame and the Parquet directory where it is stored."""

    name: str
    folder: str
    rows: DataFrame


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    out_dir: str,
    side_tables: Sequence[str] = ("benchmark",),
) -> list[StageResult]:
    """Apply the named `stages` in order to the `documents` table, checkpointing each result under `out_dir`.

    A stage is skipped if `out_dir` has its checkpoint for the same files of `documents` and `side_tables` (the
    stages' additional inputs). Stages are identified by name only: after changing a stage's code, settings or
    tokenizer, rename it to rerun it and all downstream stages. Concurrent runs must not share an `out_dir`.
    """
    fs = FileSystem(spark, out_dir)
    out_dir = out_dir.rstrip("/")
    input_id = " ".join(
        _fingerprint_table(read_table(spark, data_dir, table))
        for table in ("documents", *side_tables)
    )
    docs = read_table(spark, data_dir, "documents")
    results = []
    for stage_number, (name, stage) in enumerate(stages, 1):
        stage_dir = f"{out_dir}/{stage_number}-{name}"
        digest = hashlib.sha256(input_id.encode()).hexdigest()[:16]
        if markers := fs.glob(stage_dir, f"{digest}-*/{_MARKER}"):
            attempt_id = markers[0].split("/")[-2]
            log.info("%s: already done", name)
        else:
            attempt_id = f"{digest}-{uuid.uuid4().hex}"
            write_table(stage(spark, docs, data_dir), f"{stage_dir}/{attempt_id}")
            fs.publish(f"{stage_dir}/{attempt_id}/{_MARKER}")
        input_id = attempt_id
        docs = spark.read.parquet(f"{stage_dir}/{attempt_id}")
        results.append(StageResult(name, f"{stage_dir}/{attempt_id}", docs))
    return results


def _fingerprint_table(df: DataFrame) -> str:
    """Hash the path, size and modification time of every file that has rows, without reading data columns."""
    meta = df.metadataColumn("_metadata")
    hashes = df.select(
        xxhash64(
            meta["file_path"], meta["file_size"], meta["file_modification_time"]
        ).alias("h")
    )
    return str(hashes.distinct().agg(bit_xor("h")).first()[0])
