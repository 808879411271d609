"""Stock and sector sensitivity to the policy rate, USD/BRL and inflation."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    lag,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from tapehouse.functions.statistics import (
    correlation,
    correlation_from_sums,
    correlation_terms,
    is_non_constant,
)
from tapehouse.market import Tickers, open_market
from tapehouse.models.dimensions import with_listing
from tapehouse.models.economy import get_usd_rates, with_daily_context
from tapehouse.operators.timeseries import with_trailing_sums
from tapehouse.schemas import BAR_KEY, RAW_INDICATORS
from tapehouse.settings import DEFAULTS, Settings, Since

# Maps each output correlation column to its indicator column.
RATE_AND_FX_INDICATORS = {"corr_selic": "selic_rate", "corr_usd": "usd_brl"}
ALL_INDICATORS = {**RATE_AND_FX_INDICATORS, "corr_inflation": "inflation_rate"}

ROLLING_WINDOW = 60
MIN_PAIRS = 30

# Two regressors are treated as collinear if their squared correlation is within this tolerance of 1.
COLLINEARITY_TOLERANCE = 1e-12


def correlate_sectors(facts: DataFrame) -> DataFrame:
    """Compute the means of returns and indicators and their correlations, pooling all rows in each sector."""
    mean_cols = {
        "avg_return": "daily_return",
        "avg_selic": "selic_rate",
        "avg_usd_brl": "usd_brl",
        "avg_inflation": "inflation_rate",
    }
    return facts.groupBy("sector").agg(
        *(
            avg(col(column).cast("double")).alias(name)
            for name, column in mean_cols.items()
        ),
        *(
            correlation(col("daily_return"), col(column)).alias(name)
            for name, column in RATE_AND_FX_INDICATORS.items()
        ),
    )


def sector_macro_correlation(
    spark: SparkSession,
    data_dir: str,
    since: Since = "252D",
    until: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report the correlation of each sector's recent daily returns with the policy rate and USD/BRL."""
    market = open_market(spark, data_dir, settings)
    facts = market.facts(
        "daily_return", *ALL_INDICATORS.values(), since=since, until=until
    )
    return correlate_sectors(with_listing(facts, market.listings, "sector"))


def correlate_with_rate(facts: DataFrame) -> DataFrame:
    """Compute each ticker's mean daily return and the correlation of its returns with the policy rate."""
    daily_return = col("daily_return")
    rate = col("selic_rate")
    return facts.groupBy("ticker").agg(
        count_if(daily_return.isNotNull() & rate.isNotNull()).alias("pair_count"),
        avg(daily_return).alias("avg_return"),
        correlation(daily_return, rate).alias("selic_correlation"),
    )


def rate_sensitive_stocks(
    spark: SparkSession,
    data_dir: str,
    above: float = 0.1,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List the stocks whose return correlation with the policy rate exceeds the `above` threshold."""
    market = open_market(spark, data_dir, settings)
    correlations = correlate_with_rate(market.facts("daily_return", "selic_rate"))
    sensitive_stocks = with_listing(
        correlations.filter(col("selic_correlation") > above), market.listings, "sector"
    )
    return sensitive_stocks.select("ticker", "sector", *correlations.columns[1:])


def correlate_price_levels(facts: DataFrame) -> DataFrame:
    return facts.groupBy("ticker").agg(
        count("*").alias("fact_count"),
        *(
            correlation(col("close_price"), col(column)).alias(name)
            for name, column in RATE_AND_FX_INDICATORS.items()
        ),
    )


def price_macro_correlation(
    spark: SparkSession,
    data_dir: str,
    tickers: Tickers = None,
    since: Since = "3Y",
    until: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report the correlation of each stock's price level (not its return) with the policy rate and USD/BRL."""
    market = open_market(spark, data_dir, settings)
    facts = market.facts(
        "close_price",
        *RATE_AND_FX_INDICATORS.values(),
        since=since,
        until=until,
        tickers=tickers,
    )
    return correlate_price_levels(facts)


def compute_rolling_correlations(
    facts: DataFrame, window: int, min_pairs: int
) -> DataFrame:
    """Correlate each ticker's daily returns with each indicator over a rolling window of `window` rows."""
    terms = {
        name: correlation_terms(col("daily_return"), col(column))
        for name, column in ALL_INDICATORS.items()
    }
    term_cols = {
        f"{name}_{term}": expr
        for name, exprs in terms.items()
        for term, expr in exprs.items()
    }
    trailing_sums = with_trailing_sums(
        facts.withColumns(term_cols), term_cols, [window]
    )

    def rolling_correlation(name: str) -> Column:
        sums = {term: col(f"{name}_{term}_{window}") for term in terms[name]}
        # A null count propagates to the result. Wrapping the formula in `when` would repeat its decimal division.
        count_or_null = when(sums["count"] >= min_pairs, sums["count"])
        return correlation_from_sums(sums | {"count": count_or_null}).alias(name)

    return trailing_sums.select(
        *BAR_KEY, "daily_return", *map(rolling_correlation, terms)
    )


def rolling_macro_correlations(
    spark: SparkSession,
    data_dir: str,
    tickers: Tickers = None,
    since: Since = "5Y",
    until: date | None = None,
    window: int = ROLLING_WINDOW,
    min_pairs: int = MIN_PAIRS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report each stock's rolling return correlations with the policy rate, USD/BRL and inflation."""
    market = open_market(spark, data_dir, settings)
    facts = market.facts(
        "daily_return",
        *ALL_INDICATORS.values(),
        since=since,
        until=until,
        tickers=tickers,
    )
    return compute_rolling_correlations(facts, window, min_pairs)


def summarize_rolling_correlations(correlations: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of each ticker's rolling correlations."""
    agg_funcs = {"avg": avg, "std": stddev_samp}
    return correlations.groupBy("ticker").agg(
        *(
            func(name).alias(f"{prefix}_{name}")
            for name in RATE_AND_FX_INDICATORS
            for prefix, func in agg_funcs.items()
        )
    )


def rolling_correlation_summary(
    spark: SparkSession,
    data_dir: str,
    tickers: Tickers = None,
    since: Since = "5Y",
    until: date | None = None,
    window: int = ROLLING_WINDOW,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report the strength and stability of each stock's rolling correlations with the policy rate and USD/BRL."""
    correlations = rolling_macro_correlations(
        spark, data_dir, tickers, since, until, window, settings=settings
    )
    return summarize_rolling_correlations(correlations)


def compute_daily_factors(facts: DataFrame, usd_rates: DataFrame) -> DataFrame:
    """Compute the mean return of all stocks and the USD/BRL return since the previous quote, one row per date."""
    rate = col("usd_brl")
    prev = lag(rate).over(Window.orderBy("trade_date"))
    usd_returns = usd_rates.filter(rate > 0).select(
        "trade_date", ((rate - prev) / prev).cast("double").alias("usd")
    )
    return (
        facts.groupBy("trade_date")
        .agg(avg("daily_return").alias("market"))
        .join(usd_returns, "trade_date")
    )


def fit_factor_model(
    facts: DataFrame, factors: DataFrame, min_observations: int
) -> DataFrame:
    """Fit an OLS regression of each ticker's daily return on the market and USD factors, using covariances.

    The coefficients are null if either factor is constant or the two are collinear.
    """
    moments = (
        with_daily_context(facts, factors)
        .dropna(subset=["daily_return", "market", "usd"])
        .groupBy("ticker")
        .agg(
            count("*").alias("observations"),
            *(
                avg(name).alias(f"mean_{name}")
                for name in ("daily_return", "market", "usd")
            ),
            *(
                when(is_non_constant(col(name)), var_pop(name)).alias(f"var_{name}")
                for name in ("daily_return", "market", "usd")
            ),
            covar_pop("market", "usd").alias("overlap"),
            covar_pop("market", "daily_return").alias("with_market"),
            covar_pop("usd", "daily_return").alias("with_usd"),
        )
    )
    var_market = col("var_market")
    var_usd = col("var_usd")
    cov_factors = col("overlap")
    cov_return_market = col("with_market")
    cov_return_usd = col("with_usd")
    determinant = var_market * var_usd - cov_factors * cov_factors
    determinant = when(
        determinant > COLLINEARITY_TOLERANCE * var_market * var_usd, determinant
    )
    beta_market = (
        cov_return_market * var_usd - cov_return_usd * cov_factors
    ) / determinant
    beta_usd = (
        cov_return_usd * var_market - cov_return_market * cov_factors
    ) / determinant
    alpha = (
        col("mean_daily_return")
        - beta_market * col("mean_market")
        - beta_usd * col("mean_usd")
    )
    return moments.filter(col("observations") >= min_observations).select(
        "ticker",
        "observations",
        alpha.alias("alpha"),
        beta_market.alias("beta_market"),
        beta_usd.alias("beta_usd"),
        try_divide(
            beta_market * cov_return_market + beta_usd * cov_return_usd,
            "var_daily_return",
        ).alias("r_squared"),
    )


def macro_sensitivity_fit(
    spark: SparkSession,
    data_dir: str,
    min_observations: int = 60,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate each stock's alpha and its betas to daily market and USD/BRL returns."""
    market = open_market(spark, data_dir, settings)
    facts = market.facts("daily_return")
    usd_rates = get_usd_rates(market.tables.read(RAW_INDICATORS), settings)
    return fit_factor_model(
        facts, compute_daily_factors(facts, usd_rates), min_observations
    )
