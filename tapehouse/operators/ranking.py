"""Top-k, row numbering and percent rank operators that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    rank,
    rint,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from tapehouse.runtime import checkpoint_to_shared_dir, get_salt_bucket_count

# Quantize log2(value) in steps of 2**-40 so that floating-point noise does not break ties.
_LEVEL_BITS = 40
# Sentinel levels for zero and null, below the level of the smallest positive double, 2**-1074.
_ZERO_LEVEL = -2_000 << _LEVEL_BITS
_NULL_LEVEL = -3_000 << _LEVEL_BITS
# When the group size is known, each power-of-two value range gets one band per this many rows in the group.
_BAND_ROWS = 100_000


def top(
    df: DataFrame, n: int, order_by: Sequence[Column | str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `place`.

    Spark applies the limit in each task before the shuffle, so a large group shuffles only its candidate rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def top_and_bottom_n(
    df: DataFrame,
    measure_col: str,
    n: int,
    tiebreaker_col: str,
    per: Sequence[str] = (),
    sides: tuple[str, str] = ("best", "worst"),
) -> DataFrame:
    """Return the `n` highest and lowest rows of each group in one pass, with `side` and `place` columns.

    Rows with a null measure are excluded. On both sides, ties are broken by ascending `tiebreaker_col`.
    """
    candidates = df.filter(col(measure_col).isNotNull()).withColumn(
        "side", explode(lit(list(sides)))
    )
    sort_key = when(col("side") == sides[0], -col(measure_col)).otherwise(
        col(measure_col)
    )
    return top(candidates, n, [sort_key, tiebreaker_col], per=[*per, "side"])


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive 1-based row number across all partitions. `order_by` must have no ties.

    Rows are range-partitioned and sorted in parallel, then offset by the row counts of preceding partitions.
    The checkpoint fixes the sampled range bounds, which must be identical for both reads of the sorted rows.
    """
    position_cols = {
        "_range": spark_partition_id(),
        "_slot": monotonically_increasing_id(),
    }
    sorted_df = checkpoint_to_shared_dir(
        df.orderBy(*order_by).withColumns(position_cols)
    )
    # Safe to collect: one row per partition, regardless of input size.
    partition_stats = (
        sorted_df.groupBy("_range").agg(count("*"), F.max("_slot")).collect()
    )
    offsets, cumulative_count = {}, 0
    for partition_id, row_count, max_row_id in sorted(partition_stats):
        cumulative_count += row_count
        offsets[partition_id] = cumulative_count - max_row_id
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return sorted_df.selectExpr(
        *df.columns, f"_slot + array({offsets_sql})[_range] AS {output_col}"
    )


def _level(value_col: str) -> Column:
    """Quantize the value to an order-preserving integer on a logarithmic scale."""
    sentinel_level = when(isnull(value_col), _NULL_LEVEL).otherwise(_ZERO_LEVEL)
    return coalesce(
        rint(log2(value_col) * 2**_LEVEL_BITS).cast("bigint"), sentinel_level
    )


def percent_rank(
    df: DataFrame,
    value_col: str,
    per: Sequence[str],
    output_col: str,
    salt_key: str,
    group_size: int | None = None,
) -> DataFrame:
    """Add the exact percent rank, nulls first, of a non-negative `value_col` within groups of any size.

    The `per` columns must not be null. `df` is read twice, so checkpoint it if it is expensive to compute.

    Each group is split into narrow value bands. A row's rank is its rank within its band plus the row counts
    of the lower bands, so work is partitioned by band rather than by group. Nulls and zeros cause skew that
    banding cannot split, so they are salted by `salt_key`. This is safe because the rows in each of those bands tie.

    Each task shuffles one count per band, so overly fine bands cost as much as a second shuffle of the rows.
    Pass the approximate size of the largest group as `group_size` to tune the band width. It does not affect ranks.
    """
    num_buckets = (
        get_salt_bucket_count(df.sparkSession)
        if group_size is None
        else group_size // _BAND_ROWS + 1
    )
    level = col("_level")
    banded_df = df.withColumn("_level", _level(value_col)).withColumns(
        {
            "_band": shiftright(level, _LEVEL_BITS - (num_buckets - 1).bit_length()),
            "_salt": when(level > _ZERO_LEVEL, 0).otherwise(
                pmod(xxhash64(salt_key), lit(num_buckets))
            ),
        }
    )
    bucket_cols = [*per, "_band", "_salt"]
    group_window = Window.partitionBy(*per).orderBy("_band")
    lower_bands = group_window.rangeBetween(Window.unboundedPreceding, -1)
    all_bands = group_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_counts = banded_df.groupBy(*bucket_cols).count()
    offsets = bucket_counts.select(
        *bucket_cols,
        coalesce(F.sum("count").over(lower_bands), lit(0)).alias("_below"),
        greatest(F.sum("count").over(all_bands) - 1, lit(1)).alias("_others"),
    )
    ranked_df = banded_df.withColumn(
        "_rank", rank().over(Window.partitionBy(*bucket_cols).orderBy(level))
    )
    pct_rank = (col("_below") + col("_rank") - 1) / col("_others")
    return ranked_df.join(offsets, bucket_cols, "left").select(
        *df.columns, pct_rank.alias(output_col)
    )
