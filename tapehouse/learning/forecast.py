"""Next-day forecasts based on a stock's past returns, the policy rate and the USD/BRL rate.

A single model covers all stocks. It is trained on rows whose label was known before the split date and evaluated
on later rows. To avoid look-ahead bias, no feature uses data from after its row's trade date.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    lag,
    lead,
    lit,
    try_divide,
    when,
)

from tapehouse.functions.prices import simple_return
from tapehouse.market import open_market
from tapehouse.models.economy import get_indicators_as_of, with_daily_context
from tapehouse.operators.timeseries import ticker_window
from tapehouse.runtime import checkpoint_to_shared_dir
from tapehouse.schemas import BAR_KEY
from tapehouse.settings import DEFAULTS, Settings

log = logging.getLogger(__name__)

SPLIT_DATE = date(2025, 10, 1)

# Clip returns to this magnitude so that bad ticks and stock splits don't dominate the fit.
MAX_ABS_RETURN = 0.1
# Policy rate, in percent, imputed when the actual rate is missing.
TYPICAL_RATE = 10.0
MIN_PROBABILITY = 1e-6


@dataclass(frozen=True)
class Forecast:
    """Predictions for all examples, with mean training and held-out losses. A loss is None if its set is empty."""

    predictions: DataFrame
    training_loss: float | None
    held_out_loss: float | None


def _clip(value: Column, low: float, high: float) -> Column:
    return when(value < low, low).when(value > high, high).otherwise(value)


def _clip_return(change: Column) -> Column:
    return _clip(change, -MAX_ABS_RETURN, MAX_ABS_RETURN)


def _build_features() -> Column:
    """Build the feature array. Values are bounded to [-1, 1] to limit extrapolation on new data; nulls become 0."""
    daily_return = col("daily_return")
    features = (
        _clip_return(daily_return) / MAX_ABS_RETURN,
        daily_return > 0,
        daily_return == 0,
        daily_return > 1,
        daily_return < -0.5,
        _clip_return(col("weekly_return")) / MAX_ABS_RETURN,
        _clip(col("selic_rate") / TYPICAL_RATE - 1, -1, 1),
        _clip_return(col("usd_weekly_change")) / MAX_ABS_RETURN,
    )
    return array(*(coalesce(feature.cast("double"), lit(0.0)) for feature in features))


def build_examples(facts: DataFrame, indicators: DataFrame, split: date) -> DataFrame:
    """Build an example with `features`, `next_close` and `is_training` for each fact row that has a daily return.

    `indicators` holds the latest known policy rate and USD/BRL rate as of each calendar day.
    """
    usd_brl = col("usd_brl").cast("double")
    usd_brl_lag = lag(usd_brl, 7).over(Window.orderBy("trade_date"))
    macro = indicators.select(
        "trade_date",
        "selic_rate",
        (try_divide(usd_brl, usd_brl_lag) - 1).alias("usd_weekly_change"),
    )
    examples = with_daily_context(facts, macro).select(
        *BAR_KEY,
        "close_price",
        "daily_return",
        lead("close_price").over(ticker_window()).alias("next_close"),
        coalesce(lead("trade_date").over(ticker_window()) < split, lit(False)).alias(
            "is_training"
        ),
        _build_features().alias("features"),
    )
    return checkpoint_to_shared_dir(
        examples.filter(col("daily_return").isNotNull()).drop("daily_return")
    )


def _fit_linear_score(
    estimator: LogisticRegression | LinearRegression, examples: DataFrame, label: Column
) -> Column:
    """Fit on the training set and return the linear score as a column expression, or 0 if the set is empty."""
    training_set = examples.filter("is_training").select(
        array_to_vector("features").alias("features"),
        label.cast("double").alias("label"),
    )
    if training_set.isEmpty():
        return lit(0.0)
    model = estimator.fit(training_set)
    terms = (
        col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def forecast_direction(examples: DataFrame) -> Forecast:
    """Predict `p_up`, the probability of a strictly higher next close, using logistic regression and log loss."""
    went_up, p_up = col("went_up"), col("p_up")
    labelled = examples.withColumn("went_up", col("next_close") > col("close_price"))
    score = _fit_linear_score(
        LogisticRegression(family="binomial", regParam=1e-3, tol=1e-5),
        labelled,
        went_up,
    )
    scored = labelled.withColumn(
        "p_up", _clip(1 / (1 + exp(-score)), MIN_PROBABILITY, 1 - MIN_PROBABILITY)
    )
    loss = -F.log(when(went_up, p_up).when(~went_up, 1 - p_up))
    return _evaluate_predictions(
        scored.select(*BAR_KEY, "went_up", "is_training", "p_up"), loss, "Log loss"
    )


def forecast_close(examples: DataFrame) -> Forecast:
    """Compute `predicted_close` using linear regression. The loss is the squared error of the clipped return."""
    close = col("close_price")
    actual_return = _clip_return(simple_return(col("next_close"), close))
    predicted_return = _fit_linear_score(
        LinearRegression(solver="normal", regParam=1e-9), examples, actual_return
    )
    predicted_close = (close * (1 + _clip_return(predicted_return))).alias(
        "predicted_close"
    )
    predictions = examples.select(
        *BAR_KEY, "close_price", "next_close", "is_training", predicted_close
    )
    return _evaluate_predictions(
        predictions,
        (col("predicted_close") / close - 1 - actual_return) ** 2,
        "Mean squared error",
    )


def _evaluate_predictions(
    predictions: DataFrame, loss: Column, loss_name: str
) -> Forecast:
    is_training = col("is_training")
    train_loss, test_loss = predictions.agg(
        avg(when(is_training, loss)), avg(when(~is_training, loss))
    ).first()
    log.info(
        "%s: %s on the training rows, %s on the later rows",
        loss_name,
        train_loss,
        test_loss,
    )
    return Forecast(predictions, train_loss, test_loss)


def _load_examples(
    spark: SparkSession, data_dir: str, split: date, settings: Settings
) -> DataFrame:
    market = open_market(spark, data_dir, settings)
    facts = market.facts("close_price", "daily_return", "weekly_return")
    return build_examples(
        facts, get_indicators_as_of(market.observations, settings), split
    )


def next_day_direction(
    spark: SparkSession,
    data_dir: str,
    split: date = SPLIT_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict the probability of a higher close on the next trading day for each fact row, and log the losses."""
    return forecast_direction(
        _load_examples(spark, data_dir, split, settings)
    ).predictions


def next_close_forecast(
    spark: SparkSession,
    data_dir: str,
    split: date = SPLIT_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict the stock's close on its next trading day for each fact row, and log the losses."""
    return forecast_close(_load_examples(spark, data_dir, split, settings)).predictions
