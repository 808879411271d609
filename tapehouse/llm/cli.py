"""Run a corpus operator on a directory of tables and write the full result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tapehouse.llm.bpe import bpe_round_trip
from tapehouse.llm.chats import chat_formatting
from tapehouse.llm.decontamination import benchmark_decontamination
from tapehouse.llm.embeddings import embedding_near_duplicates
from tapehouse.llm.jaccard import jaccard_join
from tapehouse.llm.language import language_id
from tapehouse.llm.licenses import license_scan
from tapehouse.llm.pii import pii_spans
from tapehouse.llm.repeats import repeated_passage_removal
from tapehouse.llm.tables import write_table
from tapehouse.llm.token_counts import token_counts
from tapehouse.runtime import build_session
from tapehouse.sources.filesystem import FileSystem

REPORTS = (
    language_id,
    jaccard_join,
    embedding_near_duplicates,
    repeated_passage_removal,
    benchmark_decontamination,
    pii_spans,
    license_scan,
    chat_formatting,
    bpe_round_trip,
    token_counts,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected report. Exits early with status 2 if the arguments are invalid or the output exists."""
    parser = _parser()
    options = vars(parser.parse_args(argv))
    report = options.pop("report")
    output_dir = options.pop("out")
    spark = spark or build_session()
    if FileSystem(spark, output_dir).exists(output_dir):
        parser.error(f"{output_dir} already exists")
    write_table(report(spark, **options), output_dir)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m tapehouse.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__,
            help=report.__doc__.splitlines()[0],
            description=report.__doc__,
        )
        subparser.add_argument("data_dir", help="the folder of the corpus tables")
        subparser.add_argument("out", help="a new folder for the result")
        subparser.set_defaults(report=report)
    subparsers.choices["token_counts"].add_argument(
        "--cache-dir", help="a folder that keeps the counts between runs"
    )
    return parser
