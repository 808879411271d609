"""Economic context: central bank series pivoted by date.

DataFrames with one row per date are limited to the configured history range, so they hold a few thousand
rows regardless of input size. This makes unpartitioned windows and broadcast joins safe.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    lag,
    last,
    lead,
    lit,
    sequence,
    when,
)

from tapehouse.functions.rates import RATE_CATEGORIES, Bands, classify_rate
from tapehouse.models.calendar import filter_trading_days
from tapehouse.models.staging import clean_observations
from tapehouse.operators.timeseries import build_date_spine
from tapehouse.schemas import ECONOMY_COLUMNS, MARKET_HOLIDAYS, RAW_INDICATORS
from tapehouse.settings import DEFAULTS, Settings
from tapehouse.sources.warehouse import open_tables

LOW_FREQUENCIES = ("monthly", "quarterly")

# Series that support as-of lookups: (pivoted column, fact column, age column).
AS_OF_SERIES = (
    ("selic_rate", "selic_rate", "selic_age_days"),
    ("usd_brl", "usd_brl", "usd_age_days"),
    ("ipca", "inflation_rate", "inflation_age_days"),
)


def _cumulative_date_window() -> WindowSpec:
    return Window.orderBy("ref_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def _pivot_core_series(observations: DataFrame, settings: Settings) -> DataFrame:
    """Pivot the core series into columns, with one row per date on which any series has an observation."""
    value_cols = (
        F.max(when(col("indicator_code") == series.code, col("indicator_value"))).alias(
            series.column
        )
        for series in settings.core_series
    )
    return observations.groupBy("ref_date").agg(*value_cols)


def indicators_by_date(
    observations: DataFrame,
    settings: Settings = DEFAULTS,
    categories: Bands = RATE_CATEGORIES,
    without_rate: str | None = RATE_CATEGORIES.labels[-1],
) -> DataFrame:
    """Pivot the core series by date, forward-fill the monthly ones, and add spreads and the rate category.

    Dates with no policy rate get the category `without_rate`. Existing reports expect the highest category;
    pass None to leave these dates uncategorised.
    """
    forward_filled_cols = {
        series.column: last(series.column, ignorenulls=True).over(
            _cumulative_date_window()
        )
        for series in settings.core_series
        if series.is_monthly
    }
    selic_rate = col("selic_rate")
    usd_brl = col("usd_brl")
    derived_cols = {
        "real_interest_rate": selic_rate - col("ipca"),
        "selic_cdi_spread": selic_rate - col("cdi"),
        "usd_brl_change": usd_brl - lag(usd_brl).over(Window.orderBy("ref_date")),
        "selic_category": classify_rate(selic_rate, categories, unknown=without_rate),
    }
    return (
        _pivot_core_series(observations, settings)
        .withColumns(forward_filled_cols)
        .withColumns(derived_cols)
    )


def economic_context(
    observations: DataFrame, *columns: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the requested economic fact columns by `trade_date`, or all of them if none are given."""
    columns = columns or tuple(ECONOMY_COLUMNS)
    daily_codes = {
        series.column: series.code
        for series in settings.core_series
        if not series.is_monthly
    }
    if all(column in daily_codes for column in columns):
        # These columns are not forward-filled and don't depend on other series, so the scan can skip the rest.
        observations = observations.filter(
            col("indicator_code").isin([daily_codes[name] for name in columns])
        )
    column_renames = {"ref_date": "trade_date", "ipca": "inflation_rate"}
    return (
        indicators_by_date(observations, settings)
        .withColumnsRenamed(column_renames)
        .select("trade_date", *columns)
    )


def with_daily_context(df: DataFrame, daily_context: DataFrame) -> DataFrame:
    """Broadcast join a DataFrame that has one row per trade date. Unmatched rows get nulls."""
    return df.join(broadcast(daily_context), "trade_date", "left")


def get_usd_rates(
    raw_indicators: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return USD/BRL by `trade_date`, including quotes before the history range, which the first change needs."""
    is_quote = (col("indicator_code") == settings.series_code("usd_brl")) & (
        col("ref_date") <= settings.as_of
    )
    by_date = raw_indicators.filter(is_quote).groupBy(
        col("ref_date").alias("trade_date")
    )
    return by_date.agg(F.max("indicator_value").alias("usd_brl"))


def get_indicators_as_of(
    observations: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the as-of policy rate, USD/BRL and inflation, with ages in days, for each day in the history range."""
    codes = [settings.series_code(source) for source, _, _ in AS_OF_SERIES]
    pivoted = _pivot_core_series(
        observations.filter(col("indicator_code").isin(codes)), settings
    )
    daily = build_date_spine(
        observations.sparkSession, settings.history, "ref_date"
    ).join(pivoted, "ref_date", "left")
    value_cols, age_cols = [], []
    for source, value_name, age_name in AS_OF_SERIES:
        last_observed = F.max(when(col(source).isNotNull(), col("ref_date"))).over(
            _cumulative_date_window()
        )
        value_cols.append(
            last(source, ignorenulls=True)
            .over(_cumulative_date_window())
            .alias(value_name)
        )
        age_cols.append(datediff("ref_date", last_observed).alias(age_name))
    return daily.select(col("ref_date").alias("trade_date"), *value_cols, *age_cols)


def forward_fill_trading_days(
    observations: DataFrame, holidays: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forward-fill monthly and quarterly series to every trading day.

    Only the observations are shuffled; they are exploded into the much larger daily output afterwards.
    """
    series_window = Window.partitionBy("indicator_code").orderBy("ref_date")
    unbounded_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    intervals = observations.select(
        "indicator_code",
        "ref_date",
        "indicator_value",
        coalesce(
            date_sub(lead("ref_date").over(series_window), 1), lit(settings.as_of)
        ).alias("last_day"),
        last("frequency").over(unbounded_window).alias("current_frequency"),
    )
    should_fill = col("current_frequency").isin(*LOW_FREQUENCIES) & (
        col("ref_date") <= col("last_day")
    )
    daily = intervals.filter(should_fill).select(
        "indicator_code",
        explode(sequence("ref_date", "last_day")).alias("trade_date"),
        col("indicator_value").alias("daily_value"),
        col("ref_date").alias("observed_date"),
    )
    return filter_trading_days(daily, holidays)


def market_indicators_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per date with the core series, their spreads and the policy rate category."""
    observations = clean_observations(
        open_tables(spark, data_dir).read(RAW_INDICATORS), settings
    )
    return indicators_by_date(observations, settings)


def series_daily_fill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsample monthly and quarterly series to trading days so they can be joined to prices on date."""
    tables = open_tables(spark, data_dir)
    observations = clean_observations(tables.read(RAW_INDICATORS), settings)
    return forward_fill_trading_days(
        observations, tables.read(MARKET_HOLIDAYS), settings
    )
