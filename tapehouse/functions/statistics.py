"""Standard deviations and correlations that return null when undefined, instead of NaN or an error."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, rint, sqrt, stddev_pop, try_divide, when

# For constant values, the variance caused by rounding error stays below this fraction of the mean square.
RELATIVE_ROUNDING_TOLERANCE = 1e-14

_COARSE_STEP = 2**-18


def is_non_constant(value: Column) -> Column:
    """Return an aggregate that checks whether the group has at least two distinct values.

    Compares min and max, because merging partial moments can give a constant a tiny nonzero variance.
    """
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Aggregate non-null pairs to their Pearson correlation; null if either variable is constant over them."""
    x, y = when(y.isNotNull(), x.cast("double")), when(x.isNotNull(), y.cast("double"))
    return when(
        is_non_constant(x) & is_non_constant(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )


def stddev_from_sums(count: Column, total: Column, sum_squares: Column) -> Column:
    """Compute the sample standard deviation from sums; null for fewer than two values, 0 if all are equal."""
    return when(
        count > 1,
        sqrt(_scaled_variance(count, total, sum_squares) / (count * (count - 1))),
    )


def correlation_terms(change: Column, level: Column) -> dict[str, Column]:
    """Return the per-row terms to sum for `correlation_from_sums`. All terms are 0 if either input is null.

    `change` is a double and `level` a decimal of scale 6. A large, nearly constant level would cause catastrophic
    cancellation in floating-point sums, so it is scaled to integer millionths and summed exactly as a decimal.
    `change` is split into a coarse part, whose products with the level are also exact, and a residual small
    enough that its rounding error is negligible.
    """
    is_complete_pair = change.isNotNull() & level.isNotNull()
    x = when(is_complete_pair, change).otherwise(0.0)
    y = when(is_complete_pair, (level * 1_000_000).cast("bigint")).otherwise(0)
    x_coarse = rint(x / _COARSE_STEP) * _COARSE_STEP
    y_decimal = y.cast("decimal(18,0)")
    x_terms = {
        "count": is_complete_pair.cast("double"),
        "coarse": x_coarse,
        "rest": x - x_coarse,
        "xx": x * x,
    }
    return x_terms | {
        "y": y_decimal,
        "yy": y_decimal * y_decimal,
        "coarse_y": x_coarse * y,
        "rest_y": (x - x_coarse) * y,
    }


def correlation_from_sums(sums: Mapping[str, Column]) -> Column:
    """Compute the Pearson correlation from summed `correlation_terms`; null if either variable is constant."""
    count = sums["count"]
    x = sums["coarse"] + sums["rest"]
    pair_count = count.cast("decimal(9,0)")
    y_offset = try_divide(sums["y"], pair_count).cast("decimal(18,0)")
    y = sums["y"] - pair_count * y_offset
    yy = (sums["yy"] - y_offset * (sums["y"] + y)).cast("double")
    y = y.cast("double")
    y_offset = y_offset.cast("double")
    xy = (sums["coarse_y"] - y_offset * sums["coarse"]) + (
        sums["rest_y"] - y_offset * sums["rest"]
    )
    return try_divide(
        count * xy - x * y,
        sqrt(_scaled_variance(count, x, sums["xx"]) * (count * yy - y * y)),
    )


def _scaled_variance(count: Column, total: Column, sum_squares: Column) -> Column:
    """Return the population variance multiplied by the squared count."""
    scaled_variance = count * sum_squares - total * total
    return when(
        scaled_variance > RELATIVE_ROUNDING_TOLERANCE * count * sum_squares,
        scaled_variance,
    ).otherwise(0.0)
