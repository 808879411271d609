"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, PII redaction, tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables, and processes the
full output of the previous stage. All stages except the last preserve the columns of `docs`. Extra columns pass
through unchanged regardless of name, texts are never truncated, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tapehouse.llm.bpe import WORD_TOKENIZER, encode_with_digests
from tapehouse.llm.decontamination import benchmark_items, drop_contaminated
from tapehouse.llm.jaccard import drop_near_duplicates
from tapehouse.llm.language import filter_known_languages, learn_profiles
from tapehouse.llm.pii import redact_pii
from tapehouse.llm.stages import run_stages
from tapehouse.llm.tokenizer_files import TokenizerFile
from tapehouse.runtime import build_session, new_scratch_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the language profiles learned from `lang`.

    Null and empty texts are dropped. Rows with a null `lang` are excluded from profile training but are still
    filtered normally. Duplicate rows and null ids get no special handling. If `lang` is null in every row, no
    profiles are learned and all rows are dropped.
    """
    return filter_known_languages(docs, learn_profiles(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster.

    The similarity threshold is inclusive. Identical rows are reduced to one. Rows with a null id or no words
    are not clustered and are retained.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table.

    Each row is checked independently by its text, regardless of id. Null and empty texts are retained.
    """
    return drop_contaminated(docs, benchmark_items(spark, sf_dir))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholder tags, and recompute `n_chars` if present.

    All rows are retained, including duplicates. Null texts remain null.
    """
    redacted = redact_pii(docs)
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text.

    Produces one output row per input row. Null and empty texts yield no tokens.
    """
    return encode_with_digests(docs, TokenizerFile.named(WORD_TOKENIZER))


STAGES = [
    ("language_id", filter_languages),
    ("jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii", redact),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each stage's output to the shared directory."""
    return run_stages(spark, STAGES, sf_dir, new_scratch_path(spark, "pipeline"))[
        -1
    ].rows


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Clean and tokenize a corpus, printing each stage's row count and path. Rerun to resume an interrupted run."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "out", help="the folder for the stages' results, reachable by all executors"
    )
    args = parser.parse_args(arguments)
    for result in run_stages(spark or build_session(), STAGES, args.corpus, args.out):
        print(result.name, result.rows.count(), result.folder, sep="\t")


if __name__ == "__main__":
    main()
