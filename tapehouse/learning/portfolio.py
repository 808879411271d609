"""Long-only minimum-variance portfolio optimization that scales to any number of stocks.

Let a_i be the centred and scaled returns of stock i. The goal is to find weights w >= 0 that sum to 1 and minimize

    |sum_i w_i a_i|^2 + ridge * |w|^2.

The covariance matrix is quadratic in the number of stocks and is never materialized. The dual problem has one
variable per trading day: minimize

    h(y) = ridge * |y|^2 + sum_i max(0, 1 - a_i . y)^2.

Weights are proportional to the slacks max(0, 1 - a_i . y), and ridge / h(y) is a lower bound on the primal objective.
Newton's method solves the dual in a few passes over the stocks, with the duality gap as the stopping criterion.
A price spike creates a kink in h that stalls plain Newton steps, so the solver uses a smoothed h with a decaying
smoothing parameter (Chen and Mangasarian, "A Class of Smoothing Functions for Nonlinear and Mixed Complementarity
Problems", 1996).
"""

import logging
from collections.abc import Callable, Iterator
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from tapehouse.market import open_market
from tapehouse.operators.vectors import collect_series, to_dense_matrix
from tapehouse.runtime import checkpoint_to_shared_dir, distribute_package
from tapehouse.settings import DEFAULTS, Settings, Since

log = logging.getLogger(__name__)

RIDGE = 1e-4
MAX_ITERATIONS = 200
MAX_VECTOR_LENGTH = 100
# Line search candidates: 0, then about 1e-9 to 2 times the full Newton step.
STEP_SIZES = np.concatenate([[0.0], np.exp2(np.arange(-240, 9) / 8)])


class _StockBlock:
    """The vectors a_i for a batch of stocks. The squared norm of their weighted sum is the portfolio variance.

    A bad tick can make one norm 1e9 times larger than the others, which is too ill-conditioned for double precision.
    Each stock's term in h is therefore rescaled, equivalent to adding a tiny fraction of its variance to its ridge.
    """

    def __init__(self, returns: np.ndarray):
        returns = np.nan_to_num(returns)
        deviations = (returns - returns.mean(axis=1, keepdims=True)) / np.sqrt(
            max(returns.shape[1] - 1, 1)
        )
        self.scales = 1 / np.hypot(
            1, np.linalg.norm(deviations, axis=1) / MAX_VECTOR_LENGTH
        )
        self.vectors = deviations * self.scales[:, None]

    def margins(self, dual: np.ndarray) -> np.ndarray:
        return self.scales - self.vectors @ dual


def min_variance_weights(
    facts: DataFrame,
    min_observations: int,
    ridge: float = RIDGE,
    tolerance: float = 1e-7,
) -> DataFrame:
    """Compute a weight for each ticker with enough daily returns, with the objective within `tolerance` of optimal.

    Missing returns are treated as 0. The ridge penalty spreads the weight across equivalent stocks.
    """
    distribute_package(facts.sparkSession)
    series = collect_series(facts, ["ticker"], "daily_return", min_observations)
    stocks = checkpoint_to_shared_dir(
        series.select("ticker", "points.day", "points.value")
    )
    distinct_days = stocks.select(explode("day").alias("day")).distinct()
    days = np.array(sorted(row.day for row in distinct_days.collect()))
    slacks = _compute_slacks(
        stocks, days, _solve_dual(stocks, days, ridge, tolerance) if days.size else days
    )
    total_slack = slacks.agg(F.sum("slack")).scalar()
    return slacks.select(
        "ticker", "observations", (col("slack") / total_slack).alias("weight")
    )


def _solve_dual(
    stocks: DataFrame, days: np.ndarray, ridge: float, tolerance: float
) -> np.ndarray:
    """Solve the dual with two passes per iteration: one for the Newton direction and one for the line search."""
    num_days = len(days)
    dual = np.zeros(num_days)
    smoothing = 0.0
    smoothing_factor = 0.01
    for iteration in range(MAX_ITERATIONS):
        sums = _sum_over_stocks(
            stocks, days, partial(_newton_terms, dual=dual, smoothing=smoothing)
        )
        (num_stocks, total_slack, squared_slack), exposure, neg_gradient, hessian = (
            np.split(sums, [3, 3 + num_days, 3 + 2 * num_days])
        )
        objective = ridge * dual @ dual + squared_slack
        if (
            exposure @ exposure + ridge * squared_slack
            < (1 + tolerance) * ridge / objective * total_slack**2
        ):
            log.info(
                "Found the portfolio of %d stocks in %d steps", num_stocks, iteration
            )
            return dual
        direction = np.linalg.solve(
            hessian.reshape(num_days, num_days) + ridge * np.eye(num_days),
            neg_gradient - ridge * dual,
        )
        line_search_fn = partial(
            _line_search_terms, dual=dual, direction=direction, smoothing=smoothing
        )
        neg_slack_slopes = _sum_over_stocks(stocks, days, line_search_fn)
        slopes = (
            ridge * (dual @ direction + STEP_SIZES * (direction @ direction))
            - neg_slack_slopes
        )
        step_size = np.interp(0, slopes, STEP_SIZES)
        dual = dual + step_size * direction
        if step_size > 0.5:
            smoothing_factor /= 10
        smoothing = smoothing_factor * objective / num_stocks
    raise ArithmeticError(
        f"No portfolio was proven near-optimal in {MAX_ITERATIONS} steps"
    )


def _smooth_slack(margin: np.ndarray, smoothing: float) -> np.ndarray:
    """Return a smooth approximation of max(0, margin)."""
    return (margin + np.sqrt(margin * margin + 4 * smoothing)) / 2


def _newton_terms(block: _StockBlock, dual: np.ndarray, smoothing: float) -> np.ndarray:
    """Return the block's partial sums for the objective, gradient and Hessian as one flat array."""
    vectors = block.vectors
    margin = block.margins(dual)
    slack = np.maximum(margin, 0)
    smoothed_slack = _smooth_slack(margin, smoothing)
    hessian = (vectors.T * (smoothed_slack / (2 * smoothed_slack - margin))) @ vectors
    totals = [len(vectors), slack @ block.scales, slack @ slack]
    return np.concatenate(
        [totals, slack @ vectors, smoothed_slack @ vectors, hessian.ravel()]
    )


def _line_search_terms(
    block: _StockBlock, dual: np.ndarray, direction: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return the block's contribution to the negative directional derivative of h at each step size."""
    projections = block.vectors @ direction
    return projections @ _smooth_slack(
        block.margins(dual)[:, None] - np.outer(projections, STEP_SIZES), smoothing
    )


def _sum_over_stocks(
    stocks: DataFrame, days: np.ndarray, terms_fn: Callable[[_StockBlock], np.ndarray]
) -> np.ndarray:
    """Sum `terms_fn` over all stock blocks. The result size depends on the number of days, not of stocks."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zeros = terms_fn(_StockBlock(np.zeros((0, len(days)))))
        total = sum(
            (
                terms_fn(
                    _StockBlock(to_dense_matrix(batch["day"], batch["value"], days))
                )
                for batch in batches
            ),
            zeros,
        )
        yield pa.record_batch({"cell": np.arange(len(total)), "part": total})

    partial_sums = stocks.select("day", "value").mapInArrow(
        sum_partition, "cell bigint, part double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    return totals.sort_by("cell")["total"].to_numpy()


def _compute_slacks(stocks: DataFrame, days: np.ndarray, dual: np.ndarray) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            observations = batch["value"].value_lengths().cast(pa.int64())
            block = _StockBlock(to_dense_matrix(batch["day"], batch["value"], days))
            slack = block.scales * np.maximum(block.margins(dual), 0)
            yield pa.record_batch(
                {
                    "ticker": batch["ticker"],
                    "observations": observations,
                    "slack": slack,
                }
            )

    return stocks.mapInArrow(
        score_partition, "ticker string, observations bigint, slack double"
    )


def min_variance_portfolio(
    spark: SparkSession,
    data_dir: str,
    since: Since = "1Y",
    until: date | None = None,
    min_observations: int = 200,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the long-only minimum-variance portfolio of all stocks with enough observations in the period."""
    facts = open_market(spark, data_dir, settings).facts(
        "daily_return", since=since, until=until
    )
    return min_variance_weights(facts, min_observations)
