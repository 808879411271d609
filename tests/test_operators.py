"""Test the distributed operators against brute-force reference implementations."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence, sin, struct, transform

from tapehouse.functions.statistics import stddev_from_sums
from tapehouse.operators.components import connected_components
from tapehouse.operators.correlation import (
    correlation_matrix,
    find_top_correlated_series,
    find_spanning_edges,
)
from tapehouse.operators.ranking import (
    top_and_bottom_n,
    with_global_row_number,
    percent_rank,
)
from tapehouse.operators.timeseries import (
    with_lookback_rows,
    with_previous_close,
    with_trailing_sums,
)
from tests.rows import column, day, collect_tuples, weekdays


def roots_by_union_find(edges: list[tuple[str, str]]) -> dict[str, str]:
    parents = {}

    def find_root(node: str) -> str:
        while node in parents:
            node = parents[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        if min_root != max_root:
            parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def test_global_row_numbers_are_consecutive_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    names = [
        f"{prefix}{i}"
        for prefix in ("A", "a", "É", "\N{GRINNING FACE}", "￮")
        for i in range(200)
    ]
    numbered_df = with_global_row_number(
        session.createDataFrame([(name,) for name in names], "name string"),
        ["name"],
        "no",
    )
    assert collect_tuples(numbered_df, "no", "name") == list(
        enumerate(sorted(names), start=1)
    )


def test_percent_rank_counts_strictly_smaller_values(spark):
    rng = random.Random(2)
    large_group = [
        rng.choice([None, 0.0, 0.25, 1e-300, 1e300, rng.lognormvariate(-4, 1)])
        for _ in range(600)
    ]
    groups = {"crowd": large_group, "alone": [0.5], "nulls": [None, None]}
    rows = [
        (group, member, value)
        for group, values in groups.items()
        for member, value in enumerate(values)
    ]
    df = spark.createDataFrame(rows, "day string, member int, value double")
    ranked = percent_rank(df, "value", ["day"], "share", "member").collect()
    assert len(ranked) == len(rows)
    for row in ranked:
        values = groups[row.day]
        num_smaller = (
            0
            if row.value is None
            else sum(other is None or other < row.value for other in values)
        )
        assert row.share == pytest.approx(num_smaller / max(len(values) - 1, 1))


@pytest.mark.parametrize("group_size", [0, 5_000_000])
def test_percent_rank_is_independent_of_group_size_hint(spark, group_size):
    rng = random.Random(4)
    values = [
        rng.choice([None, 0.0, 0.25, rng.lognormvariate(-4, 1)]) for _ in range(300)
    ]
    df = spark.createDataFrame(
        enumerate(values), "member int, value double"
    ).withColumn("day", col("member") % 2)
    hinted_df = percent_rank(df, "value", ["day"], "share", "member", group_size)
    assert collect_tuples(hinted_df) == collect_tuples(
        percent_rank(df, "value", ["day"], "share", "member")
    )


def test_top_and_bottom_n_breaks_ties_consistently_and_skips_nulls(spark):
    df = spark.createDataFrame(
        [("b", 1), ("a", 1), ("c", 0), ("d", None)], "name string, score int"
    )
    actual = collect_tuples(
        top_and_bottom_n(df, "score", 2, "name"), "side", "place", "name"
    )
    assert actual == [
        ("best", 1, "a"),
        ("best", 2, "b"),
        ("worst", 1, "c"),
        ("worst", 2, "a"),
    ]


def test_trailing_sums_keep_precision_after_outlier_leaves_window(spark):
    rng = random.Random(3)
    values = [1e20 if i == 5 else rng.random() for i in range(120)]
    rows = [
        ("A", trade_date, value)
        for trade_date, value in zip(weekdays("2025-01-01", 120), values, strict=True)
    ]
    df = spark.createDataFrame(
        [*rows, ("B", day("2025-01-01"), 9.0)],
        "ticker string, trade_date date, x double",
    )
    window_sizes = (1, 7, 10, 11, 45, 90)
    sums_df = with_trailing_sums(df, ["x"], window_sizes).where("ticker = 'A'")
    for window_size in window_sizes:
        expected = [
            sum(values[max(0, end - window_size) : end]) for end in range(1, 121)
        ]
        assert column(sums_df, f"x_{window_size}") == pytest.approx(expected, rel=1e-13)


def test_stddev_from_sums_is_exactly_zero_for_constant_series(spark):
    df = spark.range(3000 * 100).selectExpr(
        "id DIV 100 AS ticker", "id AS trade_date", "tan(ticker) AS x"
    )
    sums_df = with_trailing_sums(
        df.selectExpr("*", "1D AS n", "x * x AS xx"), ["n", "x", "xx"], [90]
    )
    stddev = stddev_from_sums(col("n_90"), col("x_90"), col("xx_90"))
    assert sums_df.agg(F.max(stddev)).first()[0] == 0


def test_lookback_rows_span_date_gaps(spark):
    dates = ["2015-01-05", "2016-01-05", "2017-01-05", "2026-01-05"]
    bars_df = spark.createDataFrame(
        [("A", day(dt), 1) for dt in dates],
        "ticker string, trade_date date, close_price int",
    )
    assert (
        column(with_lookback_rows(bars_df, day("2026-01-01"), depth=2), "trade_date")
        == dates[1:]
    )


def test_previous_close_is_strictly_earlier(spark):
    closes = [("A", day("2026-01-05"), 1), ("A", day("2026-01-07"), 2)]
    bars_df = spark.createDataFrame(
        closes, "ticker string, trade_date date, close_price int"
    )
    keys = [
        ("A", "2026-01-05"),
        ("A", "2026-01-08"),
        ("B", "2026-01-08"),
        *[("A", "2026-01-07")] * 500,
    ]
    query_rows = [(row_id, ticker, day(dt)) for row_id, (ticker, dt) in enumerate(keys)]
    query_df = spark.createDataFrame(
        query_rows, "id int, ticker string, trade_date date"
    )
    assert column(
        with_previous_close(query_df, bars_df, "before"), "before", order="id"
    ) == [None, 2, None, *[1] * 500]


@pytest.mark.parametrize("shape", ["chain", "hub", "random"])
def test_connected_components(spark, shape):
    rng = random.Random(4)
    nodes = [f"n{i:03d}" for i in rng.sample(range(300), 300)]
    edges = {
        "chain": list(zip(nodes, nodes[1:], strict=False)),
        "hub": [("n299", node) for node in nodes],
        "random": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(170)],
    }[shape]
    components_df = connected_components(
        spark.createDataFrame(edges, "a string, b string")
    )
    assert collect_tuples(components_df) == sorted(roots_by_union_find(edges).items())


@pytest.fixture(scope="module")
def returns() -> pd.DataFrame:
    """Generate 40 return series with missing values: three correlated groups, duplicates, constants and an outlier."""
    rng = np.random.default_rng(5)
    factors = rng.normal(0, 0.02, (80, 3))
    values = factors[:, np.arange(40) % 3] + rng.normal(0, 0.011, (80, 40))
    values[rng.random(values.shape) < 0.2] = np.nan
    values[:, 30:35] = values[:, [29]]
    values[:, 35], values[:, 36] = 0.0, 0.1
    values[3, 37] = 1e6
    values[10:, 38] = np.nan
    return pd.DataFrame(values, columns=[f"s{i:02d}" for i in range(40)])


@pytest.fixture(scope="module")
def series(spark, returns):
    rows = [("one", name, list(returns[name].dropna().items())) for name in returns]
    rows.append(("another", "stranger", rows[0][2]))
    return spark.createDataFrame(
        rows, "group string, name string, points array<struct<day: int, value: double>>"
    )


def brute_force_correlations(
    returns: pd.DataFrame, min_days: int
) -> dict[tuple[str, str], float]:
    matrix = returns.loc[:, returns.nunique() > 1].corr(min_periods=min_days)
    return {
        pair: round(value, 11)
        for pair, value in matrix.stack().dropna().items()
        if pair[0] != pair[1]
    }


@pytest.mark.parametrize("block_size", [2, 7, 100])
def test_top_correlated_series_are_independent_of_block_size(
    series, returns, block_size
):
    pairs = brute_force_correlations(returns, 30)
    expected = [
        (name, rank, other, pytest.approx(-neg_corr, abs=1e-9))
        for name in returns
        for rank, (neg_corr, other) in enumerate(
            sorted((-c, b) for (a, b), c in pairs.items() if a == name)[:3], 1
        )
    ]
    assert (
        collect_tuples(
            find_top_correlated_series(series, 3, 30, block_size),
            "name",
            "place",
            "other",
            "correlation",
        )
        == expected
    )


@pytest.mark.parametrize("block_size", [2, 7, 100])
def test_spanning_edges_preserve_connected_components(series, returns, block_size):
    all_edges = [
        pair
        for pair, value in brute_force_correlations(returns, 30).items()
        if value >= 0.8
    ]
    assert roots_by_union_find(
        collect_tuples(find_spanning_edges(series, 0.8, 30, block_size))
    ) == roots_by_union_find(all_edges)


def test_spanning_edges_are_minimal_for_identical_series(spark):
    points = transform(
        sequence(lit(0), lit(59)),
        lambda n: struct(n.alias("day"), sin(n).alias("value")),
    )
    series_df = spark.range(500).select(
        lit("all").alias("group"), F.hex("id").alias("name"), points.alias("points")
    )
    assert find_spanning_edges(series_df, 0.8, 30).count() == 499


def test_correlation_matrix_contains_each_pair_exactly_once(series, returns):
    cells = collect_tuples(
        correlation_matrix(series.where("group = 'one'"), block_size=9)
    )
    overlap_counts = returns.notna().astype(int).T @ returns.notna().astype(int)
    assert [cell[:3] for cell in cells] == [
        (*pair, days) for pair, days in overlap_counts.stack().items()
    ]
    corr_by_pair = {cell[:2]: cell[3] for cell in cells}
    assert all(
        value == corr_by_pair[second, first]
        for (first, second), value in corr_by_pair.items()
    )
    assert (corr_by_pair["s00", "s00"], corr_by_pair["s36", "s36"]) == (1, None)
