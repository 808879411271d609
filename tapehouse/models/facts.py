"""Daily market fact table: prices, returns, volatility and economic context per stock and trading day."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    isnull,
    row_number,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from tapehouse.functions.dates import date_id
from tapehouse.models.calendar import filter_trading_days
from tapehouse.models.economy import with_daily_context
from tapehouse.models.measures import with_measures, with_volatility_percentile
from tapehouse.models.staging import with_intraday_moves
from tapehouse.operators.keys import broadcast_if_small
from tapehouse.runtime import estimate_num_partitions
from tapehouse.schemas import BAR_KEY, FACT_COLUMNS, RETURN_COLUMNS, VOLATILITY_COLUMNS

FACT_MEASURES = (*RETURN_COLUMNS, *VOLATILITY_COLUMNS)


def compute_session_measures(
    bars: DataFrame, holidays: DataFrame, *measures: str, since: date | None = None
) -> DataFrame:
    """Compute the given measures and return the bars for trading days on or after `since`.

    Measures are computed before non-trading days are filtered out, so an unexpected Saturday bar counts as
    Monday's previous bar. Before `since`, `bars` only needs to cover the measures' lookback.
    """
    enriched = with_measures(bars, *measures)
    return filter_trading_days(
        enriched.filter(col("trade_date") >= since) if since else enriched, holidays
    )


def partition_and_sort_by_ticker(bars: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition bars by ticker and sort each partition by ticker and date.

    Close price breaks ties between bars on the same date, so the measures are deterministic.
    """
    return bars.repartition(num_partitions, "ticker").sortWithinPartitions(
        *BAR_KEY, "close_price"
    )


def build_fact_sessions(
    bars: DataFrame, holidays: DataFrame, num_partitions: int, since: date | None = None
) -> DataFrame:
    """Compute the fact columns that depend on a ticker's history, partitioned by ticker."""
    return compute_session_measures(
        partition_and_sort_by_ticker(bars, num_partitions),
        holidays,
        *FACT_MEASURES,
        since=since
    )


def build_daily_facts(
    sessions: DataFrame,
    num_partitions: int,
    stocks: DataFrame,
    stock_count: int,
    context: DataFrame,
) -> DataFrame:
    """Build fact rows by adding the volatility rank, economic context and stock id to each session.

    `sessions` must contain all sessions for the dates it covers. If it already has `num_partitions`
    partitions by ticker, that partitioning is reused and full fact rows are never shuffled.
    """
    facts = with_intraday_moves(
        with_daily_context(
            _with_volatility_rank(sessions, num_partitions, stock_count), context
        )
    )
    with_ids = facts.join(
        broadcast_if_small(stocks.select("ticker", "stock_id"), stock_count), "ticker"
    )
    return with_ids.withColumn("date_id", date_id(col("trade_date"))).selectExpr(
        *FACT_COLUMNS
    )


def _with_volatility_rank(
    sessions: DataFrame, num_partitions: int, stock_count: int
) -> DataFrame:
    """Rank volatility per day, shuffling only the ranking columns, and join back one date-ordered array per ticker."""
    rank_cols = ("trade_date", "daily_return", "volatility_30d")
    indexed = sessions.withColumn(
        "_place", row_number().over(Window.partitionBy("ticker").orderBy(*rank_cols))
    )
    ranks = with_volatility_percentile(
        indexed.select("ticker", "_place", *rank_cols), stock_count
    )
    ordered = sort_array(collect_list(struct("_place", "volatility_percentile")))
    rank_arrays = (
        ranks.repartition(num_partitions, "ticker")
        .groupBy("ticker")
        .agg(ordered["volatility_percentile"].alias("_ranks"))
    )
    percentile = element_at("_ranks", col("_place")).alias("volatility_percentile")
    return indexed.join(rank_arrays.hint("merge"), "ticker", "left").select(
        *sessions.columns, percentile
    )


def recompute_facts(
    stored: DataFrame,
    since: date,
    late_bars: DataFrame,
    bars: DataFrame,
    stocks: DataFrame,
    stock_count: int,
    holidays: DataFrame,
    context: DataFrame,
) -> DataFrame:
    """Incrementally recompute facts on or after `since`, given the changed keys in `late_bars`.

    `stored` must contain all stored facts from that date on. Measures are recomputed only for tickers with a
    changed bar; the others are ranked using their stored volatility. Each row has `was_stored` and `is_changed`
    flags and keeps the stored row's `build_no`, which is null for new facts. Deleted facts are flagged `is_gone`
    and have keys but no values. The result is partitioned by ticker.
    """
    late_tickers = broadcast_if_small(
        late_bars.select("ticker").distinct(), stock_count
    )
    affected_bars = bars.join(late_tickers, "ticker", "left_semi")
    unaffected = stored.join(late_tickers, "ticker", "left_anti")
    num_partitions = estimate_num_partitions(
        affected_bars.select("ticker").union(unaffected.select("ticker"))
    )
    recomputed = build_fact_sessions(affected_bars, holidays, num_partitions, since)
    sessions = recomputed.unionByName(
        unaffected.select(*recomputed.columns).repartition(num_partitions, "ticker")
    )
    return _diff_facts(
        build_daily_facts(sessions, num_partitions, stocks, stock_count, context),
        stored,
        num_partitions,
    )


def _diff_facts(
    current: DataFrame, stored: DataFrame, num_partitions: int
) -> DataFrame:
    """Detect changes by row hash. Stored hashes are negated, so a key is unchanged if its hashes sum to zero.

    A join on ticker and date would also shuffle the current facts; a window reuses the partitioning by ticker.
    """
    stored_hashes = stored.select(
        *BAR_KEY, "stock_id", "build_no", (-_digest()).alias("_digest")
    )
    combined = current.withColumn("_digest", _digest()).unionByName(
        stored_hashes.repartition(num_partitions, "ticker"), allowMissingColumns=True
    )
    key_window = Window.partitionBy(*BAR_KEY)
    is_stored = isnull("date_id")
    change_cols = {
        "build_no": F.min("build_no").over(key_window),
        "was_stored": F.max(is_stored).over(key_window),
        "is_gone": F.min(is_stored).over(key_window),
        "is_changed": F.sum(col("_digest").cast("decimal(19,0)")).over(key_window) != 0,
    }
    return (
        combined.withColumns(change_cols)
        .filter(~is_stored | col("is_gone"))
        .drop("_digest")
    )


def _digest() -> Column:
    """Return a non-negative hash of a fact row. Null flags are included because xxhash64 skips nulls."""
    values = [col(name).cast(data_type) for name, data_type in FACT_COLUMNS.items()]
    return shiftrightunsigned(xxhash64(*values, *map(isnull, values)), 1)
