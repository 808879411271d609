"""Vector representations of time series, for the few jobs dominated by matrix multiplication."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, collect_list, isnotnull, size, struct, unix_date


def collect_series(
    df: DataFrame, key_cols: Sequence[str], value_col: str, min_days: int = 1
) -> DataFrame:
    """Collect each key's daily mean values into a `points` array. Row size is bounded by the number of dates."""
    daily_means = (
        df.filter(isnotnull(value_col))
        .groupBy(*key_cols, "trade_date")
        .agg(avg(value_col).alias("value"))
    )
    point = struct(unix_date("trade_date").alias("day"), "value")
    series = daily_means.groupBy(*key_cols).agg(collect_list(point).alias("points"))
    return series.filter(size("points") >= min_days)


def to_dense_matrix(
    point_days: pa.ListArray, values: pa.ListArray, days: np.ndarray | None = None
) -> np.ndarray:
    """Build a matrix with one row per series and one column per day, using NaN for missing values.

    `point_days` and `values` are the `points.day` and `points.value` lists. `days` holds sorted days since the
    epoch and defaults to those on which any series has a value.
    """
    flat_days = point_days.flatten().to_numpy()
    days = np.unique(flat_days) if days is None else days
    matrix = np.full((len(values), len(days)), np.nan)
    row_indices = np.repeat(np.arange(len(values)), values.value_lengths().to_numpy())
    matrix[row_indices, np.searchsorted(days, flat_days)] = values.flatten().to_numpy()
    return matrix
