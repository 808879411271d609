"""Test the fitted models against optimality conditions, baselines and holdout data."""

import numpy as np
import pandas as pd
import pytest

from tapehouse.learning.clusters import cluster_profiles, stock_risk_clusters
from tapehouse.learning.forecast import next_close_forecast, next_day_direction
from tapehouse.learning.portfolio import (
    RIDGE,
    min_variance_portfolio,
    min_variance_weights,
)
from tapehouse.market import open_market
from tests.rows import history, collect_tuples, weekdays


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_daily_returns(spark, data_dir: str, since: str | None = None) -> pd.DataFrame:
    return (
        open_market(spark, data_dir)
        .facts("daily_return", since=since)
        .toPandas()
        .dropna()
    )


def compute_cost_matrix(tickers: pd.Index, returns: pd.DataFrame) -> np.ndarray:
    selected_returns = returns[returns.ticker.isin(tickers)]
    wide_returns = selected_returns.pivot(
        index="trade_date", columns="ticker", values="daily_return"
    ).fillna(0)
    return wide_returns[tickers].cov().to_numpy() + RIDGE * np.eye(len(tickers))


def compute_min_cost(cost_matrix: np.ndarray) -> float:
    """Compute the exact minimum with an active-set method: add one stock at a time, dropping negative weights."""
    weights = np.zeros(len(cost_matrix))
    while (gain := np.where(weights > 0, 0, 1 - cost_matrix @ weights)).max() > 1e-7:
        support = (weights > 0) | (gain == gain.max())
        while True:
            target = np.zeros(len(cost_matrix))
            target[support] = np.linalg.solve(
                cost_matrix[np.ix_(support, support)], np.ones(support.sum())
            )
            if not (negative_idx := np.flatnonzero(target < 0)).size:
                break
            step_sizes = weights[negative_idx] / (
                weights[negative_idx] - target[negative_idx]
            )
            weights += step_sizes.min() * (target - weights)
            support[negative_idx[step_sizes.argmin()]] = False
        weights = target
    return weights @ cost_matrix @ weights / weights.sum() ** 2


def assert_near_optimal(weights: pd.Series, returns: pd.DataFrame) -> None:
    cost_matrix = compute_cost_matrix(weights.index, returns)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-9)
    assert weights.to_numpy() @ cost_matrix @ weights.to_numpy() == pytest.approx(
        compute_min_cost(cost_matrix), rel=1e-3
    )


def test_portfolio_is_near_optimal(spark, data_dir):
    portfolio = min_variance_portfolio(spark, data_dir).toPandas().set_index("ticker")
    returns = load_daily_returns(spark, data_dir, since="1Y")
    counts = returns.groupby("ticker").size()
    assert portfolio.observations.to_dict() == counts[counts >= 200].to_dict()
    assert_near_optimal(portfolio.weight, returns)
    # By convexity, the directional derivative towards the best single stock bounds the optimality gap.
    half_gradient = (
        compute_cost_matrix(portfolio.index, returns) @ portfolio.weight.to_numpy()
    )
    cost = portfolio.weight.to_numpy() @ half_gradient
    assert cost <= 1.01 * (2 * half_gradient.min() - cost)


@pytest.mark.parametrize("spike", [1e4, 1e10])
def test_portfolio_handles_outliers_and_more_stocks_than_days(spark, spike):
    rng = np.random.default_rng(9)
    values = rng.normal(0, 0.02, (30, 1)) * rng.uniform(0.5, 2, 400) + rng.normal(
        0, 0.003, (30, 400)
    )
    values[rng.integers(30, size=8), np.arange(8)] = spike
    wide_returns = pd.DataFrame(
        values, index=weekdays("2026-01-05", 30), columns=[f"T{i}" for i in range(400)]
    )
    returns = (
        wide_returns.stack()
        .rename_axis(["trade_date", "ticker"])
        .reset_index(name="daily_return")
    )
    weights = min_variance_weights(
        spark.createDataFrame(returns), min_observations=30
    ).toPandas()
    assert_near_optimal(weights.set_index("ticker").weight, returns)


def test_clusters_converge_and_beat_volatility_bucket_baseline(spark, data_dir):
    stocks = (
        stock_risk_clusters(spark, data_dir)
        .toPandas()
        .sort_values(["volatility_pct", "ticker"])
    )
    expected = (
        load_daily_returns(spark, data_dir)
        .groupby("ticker")
        .daily_return.agg(["size", "mean", "std"])
    )
    assert set(stocks.ticker) == set(expected.index[expected["size"] >= 60])
    assert list(stocks.return_pct) == pytest.approx(
        list(expected["mean"][stocks.ticker] * 25200)
    )
    assert list(stocks.volatility_pct) == pytest.approx(
        list(expected["std"][stocks.ticker] * 100 * 252**0.5)
    )

    points = stocks[["return_pct", "volatility_pct"]].to_numpy()
    points = points / points.std(axis=0)

    def compute_squared_distances(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        return sq_distances[np.arange(len(points)), labels], sq_distances.min(axis=1)

    bucket_labels = np.concatenate(
        [
            [label] * len(bucket)
            for label, bucket in enumerate(np.array_split(points, 5))
        ]
    )
    assigned_distances, nearest_distances = compute_squared_distances(
        stocks.cluster_no.to_numpy() - 1
    )
    assert set(stocks.cluster_no) == {1, 2, 3, 4, 5}
    assert (assigned_distances <= nearest_distances + 1e-12).mean() >= 0.98
    assert (
        assigned_distances.sum()
        <= compute_squared_distances(bucket_labels)[0].sum() + 1e-12
    )


@pytest.mark.parametrize(
    ("volatilities", "clusters"),
    [
        ([0.1] * 9, 1),
        ([1.0, 2.0], 2),
        ([0.1] * 40 + [0.3, 0.7], 3),
        ([0.1] * 200 + [2.0, 3.0, 4.0, 5.0, 6.0], 5),
    ],
)
def test_cluster_count_is_below_k_only_with_too_few_distinct_points(
    spark, volatilities, clusters
):
    rows = [(f"T{i}", 7.7, volatility) for i, volatility in enumerate(volatilities)]
    profiles_df = spark.createDataFrame(
        rows, "ticker string, return_pct double, volatility_pct double"
    )
    actual = collect_tuples(
        cluster_profiles(profiles_df, 5)
        .select("cluster_no", "volatility_pct")
        .distinct()
    )
    assert {label for label, _ in actual} == set(range(1, clusters + 1)) and len(
        actual
    ) == len(set(volatilities))


def test_direction_forecast_beats_baselines(spark, data_dir):
    returns = load_daily_returns(spark, data_dir)
    pdf = (
        next_day_direction(spark, data_dir)
        .toPandas()
        .merge(returns, validate="one_to_one")
    )
    assert (
        len(pdf) == len(returns) and pdf.p_up.between(0, 1, inclusive="neither").all()
    )
    pdf = pdf.dropna().astype({"went_up": float})
    train = pdf[pdf.is_training]
    holdout = pdf[~pdf.is_training]

    def log_loss(split: pd.DataFrame, probability) -> float:
        return -np.log(
            np.where(split.went_up == 1, probability, 1 - probability)
        ).mean()

    base_rate = train.went_up.mean()
    rate_by_sign = train.groupby(train.daily_return > 0).went_up.transform("mean")
    assert (
        log_loss(train, train.p_up)
        <= (log_loss(train, base_rate) + log_loss(train, rate_by_sign)) / 2
    )
    assert log_loss(holdout, holdout.p_up) <= log_loss(holdout, base_rate) + 0.05


def test_close_forecast_beats_baselines(spark, data_dir):
    pdf = (
        next_close_forecast(spark, data_dir)
        .toPandas()
        .merge(load_daily_returns(spark, data_dir), validate="one_to_one")
    )
    assert (pdf.predicted_close > 0).all() and np.isfinite(pdf.predicted_close).all()
    pdf = pdf.dropna().astype({"close_price": float, "next_close": float})
    pdf = pdf.assign(
        actual=pdf.next_close / pdf.close_price - 1,
        guess=pdf.predicted_close / pdf.close_price - 1,
    )
    train = pdf[pdf.is_training]
    holdout = pdf[~pdf.is_training]

    def clipped_mse(split: pd.DataFrame, prediction) -> float:
        return (
            (np.clip(prediction, -0.1, 0.1) - split.actual.clip(-0.1, 0.1)) ** 2
        ).mean()

    for feature in (train.daily_return, train.daily_return.clip(-0.1, 0.1)):
        for target in (train.actual, train.actual.clip(-0.1, 0.1)):
            linear_baseline = np.polyval(np.polyfit(feature, target, 1), feature)
            assert clipped_mse(train, train.guess) <= 1.002 * clipped_mse(
                train, linear_baseline
            )
    assert clipped_mse(holdout, holdout.guess) <= 1.1 * clipped_mse(holdout, 0)


@pytest.mark.parametrize(
    ("job", "guess"),
    [(next_day_direction, "p_up"), (next_close_forecast, "predicted_close")],
)
def test_future_prices_do_not_leak_into_predictions(spark, inputs, job, guess):
    september = [10 + (i * 7) % 5 / 10 for i in range(22)]
    sources = (
        inputs(raw_stocks=history("A", "2025-09-01", september + october))
        for october in ([20, 30], [5, 1])
    )
    rising, falling = (
        collect_tuples(
            job(spark, source.root).where("month(trade_date) = 9"),
            "trade_date",
            "is_training",
            guess,
        )
        for source in sources
    )
    assert rising == falling
    assert [is_training for _, is_training, _ in rising] == [True] * 20 + [False]


@pytest.mark.parametrize(
    "closes",
    [[5] * 6, [1, 2, 3, 4, 5, 6], []],
    ids=["never up", "always up", "no training"],
)
def test_forecasts_stay_in_range_with_degenerate_training_data(spark, inputs, closes):
    source = inputs(
        raw_stocks=history("A", "2025-01-06", closes)
        + history("B", "2026-01-05", [1, 2])
    )
    assert all(
        0 < row.p_up < 1 for row in next_day_direction(spark, source.root).collect()
    )
    assert all(
        0 < row.predicted_close < 10
        for row in next_close_forecast(spark, source.root).collect()
    )


@pytest.mark.parametrize(
    "job",
    [
        min_variance_portfolio,
        stock_risk_clusters,
        next_day_direction,
        next_close_forecast,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
