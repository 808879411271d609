"""Source feed quality reports: duplicates, corrections and missing deliveries.

The feed can be skewed toward one heavily polled ticker, so every report starts with an aggregation
that combines rows map-side.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    date_format,
    equal_null,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    xxhash64,
)

from tapehouse.functions.dates import is_on_utc_date, utc_date
from tapehouse.ingest.bars import BY_FETCH_TIME, accepted_bars, identified_bars
from tapehouse.ingest.series import parse_and_validate_records, filter_valid_records
from tapehouse.operators.keys import last_per_key
from tapehouse.quality.verdicts import CheckFailed
from tapehouse.runtime import checkpoint_to_shared_dir
from tapehouse.schemas import (
    BAR_KEY,
    LANDED_BARS,
    LANDED_SERIES,
    RAW_STOCKS,
    SERIES_CATALOG,
    STOCK_METADATA,
)
from tapehouse.settings import DEFAULTS, DateRange, Settings
from tapehouse.sources.files import InputFolder
from tapehouse.sources.warehouse import open_tables

# A sketch keeps 2**14 hashes: counts below that are exact, and larger ones have a standard error under 1%.
SKETCH_SIZE_LOG2 = 14


def find_duplicate_bars(deliveries: DataFrame) -> DataFrame:
    """Return the (ticker, date) keys with more than one accepted row, and the range of their close prices."""
    # Aggregate in two stages that each reduce the data; two distinct counts in one aggregate would triple the rows.
    per_close = deliveries.groupBy(*BAR_KEY, "close_price").agg(
        count("*").alias("rows"), count_distinct("delivery_id").alias("deliveries")
    )
    per_key = per_close.groupBy(*BAR_KEY).agg(
        F.sum("rows").alias("row_count"),
        F.sum("deliveries").alias("deliveries"),
        count("*").alias("distinct_closes"),
        F.min("close_price").alias("lowest_close"),
        F.max("close_price").alias("highest_close"),
    )
    return per_key.filter(col("row_count") > 1)


def duplicate_bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bars that landed more than once, and whether the vendor revised their close price."""
    return find_duplicate_bars(
        accepted_bars(InputFolder(spark, data_dir).read(LANDED_BARS, verify=True))
    )


def find_mismatched_bars(deliveries: DataFrame, raw_stocks: DataFrame) -> DataFrame:
    """Return the stored bars whose close or volume differs from their latest delivery."""
    vendor_bars = deliveries.select(
        *BAR_KEY,
        *BY_FETCH_TIME,
        col("close_price").alias("vendor_close"),
        col("volume").alias("vendor_volume"),
    )
    stored_bars = raw_stocks.select(
        *BAR_KEY,
        col("close_price").alias("stored_close"),
        col("volume").alias("stored_volume"),
    )
    values_match = equal_null("stored_close", "vendor_close") & equal_null(
        "stored_volume", "vendor_volume"
    )
    joined = last_per_key(vendor_bars, BAR_KEY, BY_FETCH_TIME).join(
        stored_bars, list(BAR_KEY)
    )
    return joined.filter(~values_match).select(
        *BAR_KEY,
        "delivery_id",
        "stored_close",
        "vendor_close",
        "stored_volume",
        "vendor_volume",
    )


def ignored_corrections(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Report vendor corrections that were skipped because bar loads are first-write-wins."""
    deliveries = accepted_bars(
        InputFolder(spark, landing_dir or data_dir).read(LANDED_BARS, verify=True)
    )
    return find_mismatched_bars(
        deliveries, open_tables(spark, data_dir).read(RAW_STOCKS)
    )


def delivery_status(
    entity_kind: str, entities: DataFrame, valid_rows: DataFrame, date_range: DateRange
) -> DataFrame:
    """Flag whether each configured `entity` got data within `date_range` from the extraction on its last day.

    `valid_rows` holds the valid landed data, with columns `entity`, `day` and `fetched_at`.
    """
    day = col("day")
    is_current = is_on_utc_date(col("fetched_at"), date_range.end) & (
        day >= date_range.start
    )
    landed = (
        valid_rows.filter(day <= date_range.end)
        .groupBy("entity")
        .agg(
            F.max(day).alias("last_landed_date"), bool_or(is_current).alias("delivered")
        )
    )
    status = entities.join(landed, "entity", "left").fillna({"delivered": False})
    return status.select(lit(entity_kind).alias("entity_kind"), "*")


def require_any_delivery(status: DataFrame) -> None:
    """Raise `CheckFailed` if a source delivered for none of its entities. Individual gaps are normal."""
    status_by_kind = status.groupBy("entity_kind").agg(
        bool_or("delivered").alias("delivered")
    )
    if missing_kinds := sorted(
        row.entity_kind for row in status_by_kind.filter(~col("delivered")).collect()
    ):
        raise CheckFailed(
            f"Nothing usable arrived for any {' or any '.join(missing_kinds)}"
        )


def missing_entities(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    *,
    strict: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report the configured stocks and series with no valid data in the business date's extraction.

    With `strict`, raises `CheckFailed` if all stocks or all series are missing.
    """
    tables = open_tables(spark, data_dir)
    landing = InputFolder(spark, landing_dir or data_dir)
    bars = accepted_bars(landing.read(LANDED_BARS, verify=True))
    records = filter_valid_records(
        parse_and_validate_records(landing.read(LANDED_SERIES, verify=True))
    )
    stock_status = delivery_status(
        "stock",
        tables.read(STOCK_METADATA).select(col("ticker").alias("entity")),
        bars.withColumnsRenamed({"ticker": "entity", "trade_date": "day"}),
        settings.lookback,
    )
    series_status = delivery_status(
        "series",
        tables.read(SERIES_CATALOG).select(col("indicator_code").alias("entity")),
        records.withColumnsRenamed({"indicator_code": "entity", "ref_date": "day"}),
        settings.lookback,
    )
    status = stock_status.union(series_status)
    if strict:
        status = checkpoint_to_shared_dir(status)
        require_any_delivery(status)
    return status.filter(~col("delivered")).drop("delivered")


def estimate_distinct_counts(bars: DataFrame) -> DataFrame:
    """Count rows and estimate distinct tickers and bars per `fetched_at` month, plus a total row labeled 'all'.

    Theta sketches keep the smallest hashes, so the estimates are unaffected by row order or duplicates,
    and the monthly sketches merge into the total without a second pass.
    """
    month = trunc(utc_date(col("fetched_at")), "month").alias("month")
    monthly_sketches = bars.groupBy(month).agg(
        count("*").alias("rows"),
        theta_sketch_agg("ticker", SKETCH_SIZE_LOG2).alias("tickers"),
        theta_sketch_agg(xxhash64(*BAR_KEY), SKETCH_SIZE_LOG2).alias("bars"),
    )
    total = monthly_sketches.agg(
        lit("all"),
        coalesce(F.sum("rows"), lit(0)),
        *(theta_union_agg(name, SKETCH_SIZE_LOG2) for name in ("tickers", "bars")),
    )
    return (
        monthly_sketches.withColumn("month", date_format("month", "yyyy-MM"))
        .union(total)
        .select(
            col("month").alias("fetch_month"),
            col("rows").alias("row_count"),
            *(
                theta_sketch_estimate(name).alias(f"approx_{name}")
                for name in ("tickers", "bars")
            ),
        )
    )


def approx_feed_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct tickers and bars in the vendor feed to measure duplication."""
    return estimate_distinct_counts(
        identified_bars(InputFolder(spark, data_dir).read(LANDED_BARS, verify=True))
    )
