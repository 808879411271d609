"""Market and sector performance by policy-rate regime."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    min_by,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tapehouse.functions.prices import annualized_return, annualized_volatility
from tapehouse.functions.rates import RATE_REGIMES, Bands, classify_rate
from tapehouse.market import open_market
from tapehouse.models.dimensions import with_listing
from tapehouse.settings import DEFAULTS, Settings

REGIME_COLUMNS = dict(
    zip(RATE_REGIMES.labels, ("low_pct", "medium_pct", "high_pct"), strict=True)
)


def summarize_regimes(facts: DataFrame, regimes: Bands = RATE_REGIMES) -> DataFrame:
    """Compute annualised return and volatility per sector and regime, excluding rows with a null policy rate."""
    rate = col("selic_rate")
    return (
        facts.filter(rate.isNotNull())
        .groupBy("sector", classify_rate(rate, regimes).alias("selic_regime"))
        .agg(
            count("*").alias("fact_count"),
            (annualized_return(avg("daily_return")) * 100).alias(
                "annualized_return_pct"
            ),
            (annualized_volatility(stddev_samp("daily_return")) * 100).alias(
                "annualized_volatility_pct"
            ),
            avg(rate.cast("double")).alias("avg_selic_rate"),
        )
    )


def rate_regime_performance(
    spark: SparkSession,
    data_dir: str,
    regimes: Bands = RATE_REGIMES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report each sector's annualised return and volatility under low, medium and high policy rates."""
    market = open_market(spark, data_dir, settings)
    facts = with_listing(
        market.facts("daily_return", "selic_rate"), market.listings, "sector"
    )
    return summarize_regimes(facts, regimes)


def pick_regime_extremes(performance: DataFrame) -> DataFrame:
    """Select the sectors with the highest and lowest return in each regime, breaking ties alphabetically."""
    return_pct = col("annualized_return_pct")
    return (
        performance.filter(return_pct.isNotNull())
        .groupBy("selic_regime")
        .agg(
            min_by("sector", struct(-return_pct, "sector")).alias("best_sector"),
            F.max(return_pct).alias("best_return_pct"),
            min_by("sector", struct(return_pct, "sector")).alias("worst_sector"),
            F.min(return_pct).alias("worst_return_pct"),
        )
    )


def regime_best_worst_sectors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the best- and worst-performing sector in each policy-rate regime."""
    return pick_regime_extremes(
        rate_regime_performance(spark, data_dir, settings=settings)
    )


def pivot_by_regime(performance: DataFrame) -> DataFrame:
    """Pivot annualised sector returns to one column per regime, including regimes with no data."""
    by_regime = performance.groupBy("sector").pivot(
        "selic_regime", list(REGIME_COLUMNS)
    )
    return by_regime.agg(first("annualized_return_pct")).withColumnsRenamed(
        REGIME_COLUMNS
    )


def regime_sector_pivot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report annualised sector returns, pivoted by policy-rate regime for a heat map."""
    return pivot_by_regime(rate_regime_performance(spark, data_dir, settings=settings))


def summarize_rate_categories(facts: DataFrame) -> DataFrame:
    return facts.groupBy("sector", "selic_category").agg(
        (avg("monthly_return") * 100).alias("avg_monthly_return_pct"),
        (avg("volatility_30d") * 100).alias("avg_volatility_pct"),
    )


def sector_rate_category_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report mean monthly return and volatility by sector and the fact table's rate category."""
    market = open_market(spark, data_dir, settings)
    facts = market.facts("monthly_return", "volatility_30d", "selic_category")
    return summarize_rate_categories(with_listing(facts, market.listings, "sector"))


def aggregate_returns_by_rate_band(facts: DataFrame, num_bands: int) -> DataFrame:
    """Average daily returns in equal-width bands between the minimum and maximum rate, including empty bands.

    A rate on a boundary falls in the lower band. Boundaries are compared as decimals, scaled up to avoid division.
    """
    rate = col("selic_rate")
    low = col("low")
    span = col("span")
    band = col("bucket_no")
    # There is at most one rate per date, so the row count is bounded by the number of dates.
    by_rate = (
        facts.filter(rate.isNotNull())
        .groupBy(rate)
        .agg(
            count("*").alias("facts"),
            count("daily_return").alias("returns"),
            F.sum("daily_return").alias("total"),
        )
    )
    global_window = Window.partitionBy()
    min_rate = F.min(rate).over(global_window)
    max_rate = F.max(rate).over(global_window)
    candidates = by_rate.withColumns(
        {"low": min_rate, "span": max_rate - min_rate}
    ).withColumn("bucket_no", explode(sequence(lit(1), lit(num_bands))))
    scaled_offset = (rate - low) * num_bands
    in_band = (scaled_offset <= span * band) & (
        (band == 1) | (scaled_offset > span * (band - 1))
    )

    def band_boundary(index: Column) -> Column:
        return first((low * num_bands + span * index).cast("double") / num_bands)

    def sum_in_band(column: str) -> Column:
        return F.sum(when(in_band, col(column)))

    return candidates.groupBy(band).agg(
        band_boundary(band - 1).alias("lower_rate"),
        band_boundary(band).alias("upper_rate"),
        coalesce(sum_in_band("facts"), lit(0)).alias("fact_count"),
        try_divide(sum_in_band("total"), sum_in_band("returns")).alias(
            "avg_daily_return"
        ),
    )


def rate_bucket_returns(
    spark: SparkSession, data_dir: str, bands: int = 5, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the market's mean daily return per policy-rate band, with boundaries derived from the data."""
    return aggregate_returns_by_rate_band(
        open_market(spark, data_dir, settings).facts("daily_return", "selic_rate"),
        bands,
    )
