"""Synthetic corpora for testing the corpus operators."""

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())},
    "conversations": {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    },
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "items": {"item_id": pa.int64(), "question": pa.string(), "answer": pa.string()},
}

# Added to every table to test name collisions with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id document digest node group weight payload score lang_pred guess spans words n_tokens n_bytes n_links "
    "class_id kept part place value kind label marks text_hash _salt"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t  ",
    "a",
    "12345 !!! ...",
    "İstanbul ΟΔΥΣΣΕΥΣ Straße é ǅ K",
    "日本語のテキスト 🙂👩‍👩‍👧 \x00\x01",
    "it's  we'LL   x\r\n\r\n y ",
]


def table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with `CONFLICTING_COLUMNS` appended. Short rows are padded with nulls."""
    schema = pa.schema(SCHEMAS[table_name])
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    for column in CONFLICTING_COLUMNS:
        arrow_table = arrow_table.append_column(
            column, pa.array([f"own {column}"] * len(arrow_table), pa.string())
        )
    return arrow_table


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(table(table_name, rows))


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    for table_name, rows in tables.items():
        pq.write_table(table(table_name, rows), data_dir / f"{table_name}.parquet")
    return str(data_dir)


def read_sample_rows(data_dir: str, table_name: str) -> list[tuple]:
    rows = pq.read_table(
        Path(data_dir) / f"{table_name}.parquet", columns=list(SCHEMAS[table_name])
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def generate_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced by new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = generate_text(seed * 1000 + index, 1, "qrstuvwxyz")
    return " ".join(words)


def with_edge_case_rows(texts: list[str | None]) -> list[tuple]:
    """Assign IDs to `texts` and `EDGE_CASE_TEXTS`, then add a duplicate row, a null ID and a reused ID with a second text."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, texts[0]), (1, texts[-1])]


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))
