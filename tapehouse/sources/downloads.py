"""Readers that convert downloaded source files to the landing schemas.

Files can be fetched with any download tool. The file name identifies the requested data, and the
modification time is used as the fetch timestamp.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    timestamp_seconds,
    unix_date,
    xxhash64,
)

from tapehouse.operators.ranking import with_global_row_number
from tapehouse.schemas import LANDED_BARS, LANDED_SERIES, LISTING_LINES
from tapehouse.sources.files import conform_to_schema

# Maps the quote vendor's CSV headers to landing column names.
VENDOR_COLUMNS = {
    "Date": "bar_time",
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "Close": "close_price",
    "Adj Close": "adj_close",
    "Volume": "volume",
}


def _file_stem() -> Column:
    return regexp_replace("_metadata.file_name", r"\.[^.]*$", "")


def _file_modification_time() -> Column:
    return col("_metadata.file_modification_time")


def read_vendor_files(spark: SparkSession, path: str) -> DataFrame:
    """Read landed bars from CSV files named by symbol, such as `ABCD4.SA.csv`. All files must share one header."""
    csv_rows = spark.read.csv(path, header=True, enforceSchema=False)

    def parse_field(field: str, name: str) -> Column:
        if name == "bar_time":
            # The field starts with the trading session's local date; a time and an offset may follow.
            return timestamp_seconds(
                unix_date(col(field).try_cast("date")).cast("bigint") * 86_400
            )
        return col(field).try_cast("double").try_cast(LANDED_BARS.columns[name])

    landed = csv_rows.select(
        xxhash64("_metadata.file_path", _file_modification_time(), "*").alias(
            "delivery_id"
        ),
        _file_stem().alias("symbol"),
        *(
            parse_field(field, name).alias(name)
            for field, name in VENDOR_COLUMNS.items()
            if field in csv_rows.columns
        ),
        _file_modification_time().alias("fetched_at"),
    )
    return conform_to_schema(landed, LANDED_BARS)


def read_series_files(spark: SparkSession, path: str) -> DataFrame:
    """Read landed API responses from JSON files named by series code, such as `432.json`."""
    landed = spark.read.text(path, wholetext=True).select(
        xxhash64("_metadata.file_path", _file_modification_time()).alias("response_id"),
        _file_stem().alias("indicator_code"),
        _file_modification_time().alias("fetched_at"),
        lit(200).alias("http_status"),
        col("value").alias("payload"),
    )
    return conform_to_schema(landed, LANDED_SERIES)


def read_listing_files(spark: SparkSession, path: str) -> DataFrame:
    """Read stock listing CSV files as text lines, numbered from the first line of the oldest file."""
    lines = spark.read.text(path).select(
        _file_modification_time().alias("delivered_at"),
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    )
    sort_columns = ["delivered_at", "file_name", "file_block_start", "position"]
    return conform_to_schema(
        with_global_row_number(lines, sort_columns, "line_id"), LISTING_LINES
    )
