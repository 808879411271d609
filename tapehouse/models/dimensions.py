"""Stock and indicator dimensions, and metadata inference for stocks that have none."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    explode,
    left,
    lit,
    min_by,
    sequence,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tapehouse.functions.text import placeholder_company_name
from tapehouse.models.staging import clean_bars
from tapehouse.operators.keys import first_per_key, last_per_key
from tapehouse.operators.ranking import with_global_row_number
from tapehouse.runtime import checkpoint_to_shared_dir
from tapehouse.schemas import (
    DIM_INDICATOR,
    DIM_STOCK,
    LISTING_COLUMNS,
    RAW_STOCKS,
    SECTOR_RULES,
    STOCK_METADATA,
)
from tapehouse.settings import DEFAULTS, Settings
from tapehouse.sources.warehouse import open_tables

# Default values for missing stock or series metadata.
LISTING_DEFAULTS = {
    "sector": "Other",
    "subsector": "Other",
    "market_cap_category": "Mid Cap",
    "listing_segment": "Novo Mercado",
}
LARGE_CAP = "Large Cap"
DEFAULT_SERIES_DESCRIPTION = "Economic indicator from BCB"

LISTING_ATTRIBUTES = tuple(name for name in LISTING_COLUMNS if name != "ticker")


class StockIdSummary(NamedTuple):
    """Row count of the stock dimension and a fingerprint of the ids assigned by its first build."""

    count: int
    fingerprint: int


def summarize_stock_ids(stocks: DataFrame) -> StockIdSummary:
    first_build_hash = when(col("first_build") == 1, xxhash64("ticker", "stock_id"))
    return StockIdSummary(
        *stocks.agg(F.count("*"), zeroifnull(bit_xor(first_build_hash))).first()
    )


def _coalesce_with_default(attribute: str) -> Column:
    if attribute == "company_name":
        return coalesce(attribute, placeholder_company_name(col("ticker")))
    return coalesce(attribute, lit(LISTING_DEFAULTS[attribute]))


def with_listing(df: DataFrame, listings: DataFrame, *attributes: str) -> DataFrame:
    """Join the given listing attributes on ticker, filling missing values with defaults.

    The metadata grows with the market, so the join has no broadcast hint. The output of a window or
    aggregation by ticker is already partitioned on the join key.
    """
    joined = df.join(listings.select("ticker", *attributes), "ticker", "left")
    return joined.withColumns(
        {name: _coalesce_with_default(name) for name in attributes}
    )


def get_traded_stocks(bars: DataFrame) -> DataFrame:
    """Return one row per ticker with its first and last trade dates."""
    return bars.groupBy("ticker").agg(
        F.min("trade_date").alias("first_traded_date"),
        F.max("trade_date").alias("last_traded_date"),
    )


def build_stock_dimension(
    bars: DataFrame,
    listings: DataFrame,
    previous_dim: DataFrame | None = None,
    build_no: int = 1,
) -> DataFrame:
    """Build the stock dimension, with listing attributes and a surrogate key for every traded ticker.

    Tickers in `previous_dim` keep their ids, since stored facts reference them, and are retained even if
    they no longer have bars. New tickers get the next ids in alphabetical order.
    """
    traded = get_traded_stocks(bars)
    if previous_dim is None:
        stocks = with_global_row_number(traded, ["ticker"], "stock_id").withColumn(
            "first_build", lit(build_no)
        )
    else:
        stocks = _with_stable_ids(
            checkpoint_to_shared_dir(traded), previous_dim, build_no
        )
    enriched = with_listing(stocks, listings, *LISTING_ATTRIBUTES)
    return enriched.withColumn("is_active", col("last_traded_date").isNotNull()).select(
        *DIM_STOCK.columns
    )


def _with_stable_ids(
    traded: DataFrame, previous_dim: DataFrame, build_no: int
) -> DataFrame:
    existing = previous_dim.select("ticker", "stock_id", "first_build")
    max_id = coalesce(existing.agg(F.max("stock_id")).scalar(), lit(0))
    added = with_global_row_number(
        traded.join(existing, "ticker", "left_anti"), ["ticker"], "stock_id"
    ).withColumns({"stock_id": col("stock_id") + max_id, "first_build": lit(build_no)})
    return existing.join(traded, "ticker", "left").unionByName(added)


def build_indicator_dimension(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build one row per observed series from its latest observation, so a change of unit adds no row."""
    latest = last_per_key(
        observations.drop("indicator_value"), ["indicator_code"], ["ref_date"]
    )
    with_ids = with_global_row_number(latest, ["indicator_code"], "indicator_id")
    enriched = with_ids.join(
        catalog.select("indicator_code", "description"), "indicator_code", "left"
    )
    return enriched.fillna({"description": DEFAULT_SERIES_DESCRIPTION}).select(
        *DIM_INDICATOR.columns
    )


def classify_by_prefix(tickers: DataFrame, rules: DataFrame) -> DataFrame:
    """Assign each distinct ticker the sector and subsector of the matching prefix rule with the lowest `rule_rank`.

    A ticker has only a few prefixes, so they are exploded and equi-joined to the rules, which avoids a
    cross join.
    """
    ticker = col("ticker")
    lengths = sequence(lit(0), F.length(ticker))
    prefixes = explode(transform(lengths, lambda length: left(ticker, length))).alias(
        "ticker_prefix"
    )
    best_rules = first_per_key(rules, ["ticker_prefix"], ["rule_rank"])
    matches = (
        tickers.select(ticker)
        .distinct()
        .select(ticker, prefixes)
        .join(best_rules, "ticker_prefix", "left")
    )
    label_cols = ("sector", "subsector")
    best_matches = matches.groupBy("ticker").agg(
        F.min("rule_rank").alias("rule_rank"),
        *(min_by(name, "rule_rank").alias(name) for name in label_cols)
    )
    return best_matches.withColumns(
        {name: _coalesce_with_default(name) for name in label_cols}
    )


def infer_stock_metadata(
    tickers: DataFrame, rules: DataFrame, large_caps: DataFrame
) -> DataFrame:
    """Infer metadata when none is maintained: sectors from prefix rules, market cap category from `large_caps`."""
    cap_categories = large_caps.select(
        "ticker", lit(LARGE_CAP).alias("market_cap_category")
    ).distinct()
    classified = classify_by_prefix(tickers, rules).join(
        cap_categories, "ticker", "left"
    )
    return classified.select(
        "ticker",
        placeholder_company_name(col("ticker")).alias("company_name"),
        "sector",
        "subsector",
        _coalesce_with_default("market_cap_category").alias("market_cap_category"),
        lit(LISTING_DEFAULTS["listing_segment"]).alias("listing_segment"),
    )


def listings_from_rules(
    spark: SparkSession,
    data_dir: str,
    large_caps: Sequence[str] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Derive all listing attributes of every traded ticker from rules, to seed or cross-check the metadata.

    `large_caps` defaults to the tickers marked as large caps in the metadata. All others are mid caps.
    """
    tables = open_tables(spark, data_dir)
    if large_caps is None:
        large_df = tables.read(STOCK_METADATA).filter(
            col("market_cap_category") == LARGE_CAP
        )
    else:
        large_df = spark.createDataFrame(
            [(ticker,) for ticker in large_caps], "ticker string"
        )
    return infer_stock_metadata(
        clean_bars(tables.read(RAW_STOCKS), settings),
        tables.read(SECTOR_RULES),
        large_df,
    )


def classify_ticker_prefixes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each traded ticker's sector and subsector from the prefix rules, or 'Other' if no rule matches."""
    tables = open_tables(spark, data_dir)
    return classify_by_prefix(
        clean_bars(tables.read(RAW_STOCKS), settings), tables.read(SECTOR_RULES)
    )
