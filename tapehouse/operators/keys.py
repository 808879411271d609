"""Skew-tolerant deduplication, joins and partitioning by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, lit, pmod, xxhash64

from tapehouse.operators.ranking import top
from tapehouse.runtime import get_salt_bucket_count

# At a few dozen bytes per key, this limits a broadcast to tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on `key`, keeping the first row when sorted by the `order` columns.

    Each task emits only its own first row per key, so a hot key adds just one row per task to the shuffle.
    """
    return top(rows, 1, order, per=key).drop("place")


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on `key`, keeping the last row when sorted by the `order` columns."""
    return top(rows, 1, [desc(name) for name in order], per=key).drop("place")


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left join `rows`, which may be skewed on `key`, to a potentially large `lookup` with one row per key.

    Rows are salted with a hash of `salt_by`. Each lookup row is replicated only for the salts its key has.
    """
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(salt_by), lit(get_salt_bucket_count(rows.sparkSession)))
    )
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], "left").drop("_salt")


def repartition_for_write(
    rows: DataFrame, partition_col: str, salt_by: Sequence[str]
) -> DataFrame:
    """Rebalance rows for a write partitioned by `partition_col`, salting each partition with a hash of `salt_by`."""
    bucket = pmod(xxhash64(*salt_by), lit(get_salt_bucket_count(rows.sparkSession)))
    return (
        rows.withColumn("_bucket", bucket)
        .hint("rebalance", partition_col, "_bucket")
        .drop("_bucket")
    )


def is_broadcastable(count: int) -> bool:
    """Check whether `count` keys, or similarly narrow rows, fit within the broadcast limit."""
    return count <= MAX_BROADCAST_KEYS


def broadcast_if_small(df: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row `count` is within the limit; otherwise return it as is."""
    return broadcast(df) if is_broadcastable(count) else df
