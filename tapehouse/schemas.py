"""Explicit schemas for all input and stored tables. Readers never infer types."""

from dataclasses import dataclass

PRICE_TYPE = "decimal(12,4)"
VALUE_TYPE = "decimal(18,6)"
PERCENT_TYPE = "decimal(18,2)"

MAX_TICKER_LENGTH = 10


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    `date_column` partitions a stored table by year. `serial_column` is populated on insert with ids that increase
    across loads. `optional` columns may be missing from input files and default to null.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    date_column: str | None = None
    serial_column: str | None = None
    optional: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())


def _columns_of_type(dtype: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, dtype)


BAR_KEY = ("ticker", "trade_date")
OBSERVATION_KEY = ("indicator_code", "ref_date")
OHLC = ("open_price", "high_price", "low_price", "close_price")

BAR_COLUMNS = {
    "ticker": "string",
    "trade_date": "date",
    **_columns_of_type(PRICE_TYPE, *OHLC),
    "volume": "bigint",
    "adj_close": PRICE_TYPE,
}
BAR_VALUES = {name: dtype for name, dtype in BAR_COLUMNS.items() if name not in BAR_KEY}
_AUDIT_COLUMNS = {"loaded_at": "timestamp", "source_name": "string"}

# Landing layer: data as delivered by the sources.

LANDED_BARS = TableSpec(
    "landed_bars",
    {
        "delivery_id": "bigint",
        "symbol": "string",
        "bar_time": "timestamp",
        **_columns_of_type("double", *OHLC, "adj_close"),
        "volume": "bigint",
        "fetched_at": "timestamp",
    },
    key=("delivery_id",),
    optional=("adj_close",),
)
LANDED_SERIES = TableSpec(
    "landed_series",
    {
        "response_id": "bigint",
        "indicator_code": "string",
        "fetched_at": "timestamp",
        "http_status": "int",
        "payload": "string",
    },
    key=("response_id",),
)
LANDED_FX = TableSpec("landed_fx", {"bar_time": "timestamp", "close_price": "double"})
LISTING_LINES = TableSpec(
    "listing_lines",
    {"line_id": "bigint", "file_name": "string", "line_text": "string"},
    key=("line_id",),
)

# Seed tables: reference data maintained by the team.

LISTING_COLUMNS = _columns_of_type(
    "string",
    "ticker",
    "company_name",
    "sector",
    "subsector",
    "market_cap_category",
    "listing_segment",
)
STOCK_METADATA = TableSpec(
    "stock_metadata",
    {**LISTING_COLUMNS, "line_id": "bigint"},
    key=("ticker",),
    optional=("line_id",),
)
_SERIES_METADATA_COLUMNS = _columns_of_type(
    "string", "indicator_code", "indicator_name", "description", "unit", "frequency"
)
SERIES_CATALOG = TableSpec(
    "series_catalog",
    {**_SERIES_METADATA_COLUMNS, "first_date": "date"},
    key=("indicator_code",),
)
SECTOR_RULES = TableSpec(
    "sector_rules",
    {
        "rule_rank": "bigint",
        **_columns_of_type("string", "ticker_prefix", "sector", "subsector"),
    },
    key=("rule_rank",),
)
MARKET_PERIODS = TableSpec(
    "market_periods",
    {"period_name": "string", "start_date": "date", "end_date": "date"},
    key=("period_name",),
)
MARKET_HOLIDAYS = TableSpec(
    "market_holidays",
    {"month_day": "string", "holiday_name": "string"},
    key=("month_day",),
)

# Raw layer: the first write wins for each key, until vendor corrections are applied.

RAW_STOCKS = TableSpec(
    "raw_stocks",
    {"bar_id": "bigint", **BAR_COLUMNS, **_AUDIT_COLUMNS, "delivery_id": "bigint"},
    key=BAR_KEY,
    date_column="trade_date",
    serial_column="bar_id",
    optional=("delivery_id",),
)
RAW_INDICATORS = TableSpec(
    "raw_indicators",
    {
        "obs_id": "bigint",
        "indicator_code": "string",
        "indicator_name": "string",
        "ref_date": "date",
        "indicator_value": VALUE_TYPE,
        "unit": "string",
        "frequency": "string",
        **_AUDIT_COLUMNS,
        "response_id": "bigint",
    },
    key=OBSERVATION_KEY,
    date_column="ref_date",
    serial_column="obs_id",
    optional=("response_id",),
)
BAR_CORRECTIONS = TableSpec(
    "bar_corrections",
    {
        **BAR_COLUMNS,
        "delivery_id": "bigint",
        **{f"replaced_{name}": dtype for name, dtype in BAR_VALUES.items()},
    },
    key=(*BAR_KEY, "delivery_id"),
    date_column="trade_date",
)

# Quarantine: input rejected during loading, stored as it landed.

REJECTED_BARS = TableSpec(
    "rejected_bars",
    {**LANDED_BARS.columns, "reason": "string", "copies": "bigint"},
    key=("delivery_id",),
)
REJECTED_SERIES = TableSpec(
    "rejected_series_records",
    {
        "response_id": "bigint",
        "record_no": "int",
        **_columns_of_type("string", "indicator_code", "reason", "rejected_text"),
    },
    key=("response_id", "record_no"),
)
REJECTED_LISTINGS = TableSpec(
    "rejected_listing_lines",
    {**LISTING_LINES.columns, "reason": "string"},
    key=("file_name", "line_id"),
)

# Star schema: dimension and fact tables.

DIM_DATE = TableSpec(
    "dim_date",
    {
        "date_id": "int",
        "calendar_date": "date",
        **_columns_of_type("int", "year", "iso_year", "quarter"),
        "quarter_name": "string",
        "quarter_start_date": "date",
        "month": "int",
        **_columns_of_type("string", "month_name", "month_name_short"),
        "month_start_date": "date",
        **_columns_of_type("int", "week_of_year", "day_of_week"),
        **_columns_of_type("string", "day_name", "day_name_short"),
        **_columns_of_type("int", "day_of_month", "day_of_year"),
        **_columns_of_type("boolean", "is_weekend", "is_month_start", "is_month_end"),
        "holiday_name": "string",
        **_columns_of_type("boolean", "is_holiday", "is_trading_day"),
    },
    key=("date_id",),
)
DIM_STOCK = TableSpec(
    "dim_stock",
    {
        "stock_id": "bigint",
        **LISTING_COLUMNS,
        **_columns_of_type("date", "first_traded_date", "last_traded_date"),
        "is_active": "boolean",
        "first_build": "int",
    },
    key=("ticker",),
)
DIM_INDICATOR = TableSpec(
    "dim_indicator",
    {"indicator_id": "bigint", **_SERIES_METADATA_COLUMNS},
    key=("indicator_code",),
)
RETURN_COLUMNS = (
    "daily_return",
    "weekly_return",
    "monthly_return",
    "yearly_return",
    "ytd_return",
)
VOLATILITY_COLUMNS = (
    "volatility_7d",
    "volatility_30d",
    "volatility_90d",
    "annualized_volatility",
)
ECONOMY_COLUMNS = {
    **_columns_of_type(
        VALUE_TYPE, "selic_rate", "inflation_rate", "usd_brl", "cdi", "unemployment"
    ),
    "real_interest_rate": "decimal(19,6)",
    "selic_category": "string",
}
FACT_COLUMNS = {
    "date_id": "int",
    "stock_id": "bigint",
    **BAR_COLUMNS,
    "intraday_range": "decimal(13,4)",
    **_columns_of_type(
        "double",
        "intraday_range_pct",
        *RETURN_COLUMNS,
        *VOLATILITY_COLUMNS,
        "volatility_percentile",
    ),
    **ECONOMY_COLUMNS,
}
# `numbering` is a fingerprint of the stock ids used in the table's last rebuild.
FACT_DAILY_MARKET = TableSpec(
    "fact_daily_market",
    {**FACT_COLUMNS, "build_no": "int", "numbering": "bigint"},
    key=("stock_id", "trade_date"),
    date_column="trade_date",
)

# Incremental state: raw history retained by the daily run, and the range for which it is complete.

TAIL_RANGE_COLUMNS = {"from_date": "date", "through": "date", "raw_version": "bigint"}
STOCK_TAILS = TableSpec(
    "stock_tails",
    {
        "ticker": "string",
        "trade_date": "date",
        "close_price": PRICE_TYPE,
        **TAIL_RANGE_COLUMNS,
    },
    key=BAR_KEY,
)
SERIES_TAILS = TableSpec(
    "series_tails",
    {
        **_columns_of_type(
            "string", "indicator_code", "indicator_name", "unit", "frequency"
        ),
        "ref_date": "date",
        **TAIL_RANGE_COLUMNS,
    },
    key=("indicator_code",),
)

DATA_TEST_RESULTS = TableSpec(
    "data_test_results",
    {
        "run_time": "timestamp",
        **_columns_of_type("string", "model", "column_name", "test_name"),
        "failures": "bigint",
        "status": "string",
    },
    key=("run_time", "model", "column_name", "test_name"),
)

SEED_TABLES = (
    STOCK_METADATA,
    SERIES_CATALOG,
    SECTOR_RULES,
    MARKET_PERIODS,
    MARKET_HOLIDAYS,
)
RAW_TABLES = (RAW_STOCKS, RAW_INDICATORS)
QUARANTINE_TABLES = (REJECTED_BARS, REJECTED_SERIES, REJECTED_LISTINGS)
MART_TABLES = (DIM_DATE, DIM_STOCK, DIM_INDICATOR, FACT_DAILY_MARKET)
