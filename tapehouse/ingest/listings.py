"""Load stock listings from landed CSV lines into the metadata table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, length, struct, when

from tapehouse.ingest.result import LoadResult
from tapehouse.operators.keys import first_per_key, last_per_key
from tapehouse.runtime import run_in_parallel
from tapehouse.schemas import (
    LISTING_COLUMNS,
    LISTING_LINES,
    MAX_TICKER_LENGTH,
    REJECTED_LISTINGS,
    STOCK_METADATA,
)
from tapehouse.sources.files import InputFolder, conform_to_schema
from tapehouse.sources.table import WriteResult
from tapehouse.sources.warehouse import Warehouse, sandbox

RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in LISTING_COLUMNS.items()
)
CSV_OPTIONS = {"escape": '"'}

# Spark's CSV parser accepts unclosed quotes and extra or missing fields, so validate the line format first.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",][^,]*+|)'
_VALID_LINE_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(LISTING_COLUMNS) - 1}}}\z"
)
# The header may be preceded by a byte order mark (BOM), which spreadsheet exports add at the start of a file.
_HEADER_PATTERN = r'\A\x{FEFF}?(?:ticker|"ticker")(?:,|\z)'


def parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    """Drop header lines, then add the parsed `listing` and a rejection `reason` (null for valid lines)."""
    text = col("line_text")
    listing = col("listing")
    reason = (
        when(text.isNull() | ~text.rlike(_VALID_LINE_PATTERN), "malformed_line")
        .when(
            listing["ticker"].isNull() | listing["company_name"].isNull(),
            "missing_field",
        )
        .when(length(listing["ticker"]) > MAX_TICKER_LENGTH, "ticker_too_long")
    )
    records = conform_to_schema(lines, LISTING_LINES).filter(
        text.isNull() | ~text.rlike(_HEADER_PATTERN)
    )
    return records.withColumn(
        "listing", from_csv(text, RECORD_SCHEMA, CSV_OPTIONS)
    ).withColumn("reason", reason)


def _valid_listings(parsed_lines: DataFrame) -> DataFrame:
    return parsed_lines.filter(col("reason").isNull()).select("listing.*", "line_id")


def _quarantine_listings(warehouse: Warehouse, parsed_lines: DataFrame) -> WriteResult:
    rejected = parsed_lines.filter(col("reason").isNotNull()).select(
        *REJECTED_LISTINGS.columns
    )
    return warehouse.table(REJECTED_LISTINGS).insert_absent(rejected)


def with_change_kind(listings: DataFrame, existing: DataFrame) -> DataFrame:
    """Add a `change_kind` of 'inserted', 'updated' or 'unchanged' by comparing each listing with `existing`."""
    values = struct(*LISTING_COLUMNS)
    old_values = col("_before")
    change_kind = (
        when(old_values.isNull(), "inserted")
        .when(old_values == values, "unchanged")
        .otherwise("updated")
    )
    joined = listings.join(
        existing.select("ticker", values.alias("_before")), "ticker", "left"
    )
    return joined.withColumn("change_kind", change_kind).drop("_before")


def add_listings(warehouse: Warehouse, lines: DataFrame) -> LoadResult:
    """Insert the first valid listing for each ticker not already in the metadata table."""
    parsed_lines = parse_and_validate_lines(lines)
    first_listings = first_per_key(
        _valid_listings(parsed_lines), ["ticker"], ["line_id"]
    )
    inserted, quarantined = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.table(STOCK_METADATA).insert_absent(first_listings),
        lambda: _quarantine_listings(warehouse, parsed_lines),
    )
    return LoadResult(inserted, quarantined)


def update_listings(warehouse: Warehouse, lines: DataFrame) -> LoadResult:
    """Upsert the latest valid listing for each ticker, replacing the entire row. Unchanged rows are skipped."""
    parsed_lines = parse_and_validate_lines(lines)
    metadata = warehouse.table(STOCK_METADATA)
    latest_listings = last_per_key(
        _valid_listings(parsed_lines), ["ticker"], ["line_id"]
    )
    changes = with_change_kind(latest_listings, metadata.read()).filter(
        col("change_kind") != "unchanged"
    )
    upserted, quarantined = run_in_parallel(
        warehouse.spark,
        lambda: metadata.upsert(changes),
        lambda: _quarantine_listings(warehouse, parsed_lines),
    )
    return LoadResult(upserted, quarantined)


def load_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new tickers into a sandbox copy of the metadata table and return it; `line_id` marks the new rows."""
    inputs = InputFolder(spark, data_dir)
    warehouse = sandbox(inputs, STOCK_METADATA)
    add_listings(warehouse, inputs.read(LISTING_LINES))
    return warehouse.read(STOCK_METADATA)


def listing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed listings into a sandbox copy of the metadata table and return it with `change_kind`."""
    inputs = InputFolder(spark, data_dir)
    warehouse = sandbox(inputs, STOCK_METADATA)
    old_snapshot = warehouse.read(STOCK_METADATA)
    update_listings(warehouse, inputs.read(LISTING_LINES))
    return with_change_kind(warehouse.read(STOCK_METADATA), old_snapshot).select(
        *LISTING_COLUMNS, "change_kind"
    )
