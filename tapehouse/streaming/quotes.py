"""A live quote board with each stock's latest price and its change since the previous session."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    equal_null,
    get,
    sort_array,
    struct,
)

from tapehouse.functions.dates import utc_date
from tapehouse.functions.prices import percent_change
from tapehouse.ingest.bars import accepted_bars
from tapehouse.operators.ranking import top
from tapehouse.schemas import BAR_KEY, LANDED_BARS, PRICE_TYPE, TableSpec
from tapehouse.settings import Settings
from tapehouse.sources.files import InputFolder
from tapehouse.sources.table import WriteResult
from tapehouse.sources.warehouse import Warehouse, sandbox
from tapehouse.streaming.runner import REPLAY_BATCHES, StreamJob

# Field order matters: structs compare field by field, so the maximum struct is the latest quote.
QUOTE_FIELDS = {
    "trade_date": "date",
    "fetched_at": "timestamp",
    "delivery_id": "bigint",
    "close_price": PRICE_TYPE,
    "volume": "bigint",
}

QUOTE_BOARD = TableSpec(
    "quote_board",
    {
        "ticker": "string",
        "trade_date": "date",
        "last_price": PRICE_TYPE,
        "volume": "bigint",
        "delivery_id": "bigint",
        "previous_date": "date",
        "previous_close": PRICE_TYPE,
        "change_pct": "double",
        "quotes": f"array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in QUOTE_FIELDS.items())}>>",
    },
    key=("ticker",),
)


def _get_latest_quotes(landed: DataFrame) -> DataFrame:
    """Collect the latest quote for each of a ticker's two most recent trade dates into the `offered` column."""
    deliveries_df = accepted_bars(landed).filter(
        col("trade_date") <= utc_date(col("fetched_at"))
    )
    latest_df = deliveries_df.groupBy(*BAR_KEY).agg(
        F.max(struct(*QUOTE_FIELDS)).alias("quote")
    )
    last_two_df = top(latest_df, 2, [desc("trade_date")], per=["ticker"])
    return last_two_df.groupBy("ticker").agg(collect_list("quote").alias("offered"))


def _board_columns(quotes: Column) -> list[Column]:
    latest = get(quotes, 0)
    previous = get(quotes, 1)
    return [
        latest["trade_date"].alias("trade_date"),
        latest["close_price"].alias("last_price"),
        latest["volume"].alias("volume"),
        latest["delivery_id"].alias("delivery_id"),
        previous["trade_date"].alias("previous_date"),
        previous["close_price"].alias("previous_close"),
        percent_change(latest["close_price"], previous["close_price"]).alias(
            "change_pct"
        ),
        quotes.alias("quotes"),
    ]


def compute_board_changes(board_df: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the quote board rows to insert or update for the landed bars.

    Each row stores its two source quotes. Merging takes the maximum of the stored and incoming quotes for
    each of the last two sessions, so it is idempotent and independent of arrival order.
    """
    ranked = col("ranked")
    earlier_quotes = F.filter(
        ranked, lambda quote: quote["trade_date"] < ranked[0]["trade_date"]
    )
    return (
        _get_latest_quotes(landed)
        .join(board_df.select("ticker", "quotes"), "ticker", "left")
        .withColumn(
            "ranked",
            sort_array(concat("offered", coalesce("quotes", array())), asc=False),
        )
        .withColumn(
            "merged", concat(F.slice(ranked, 1, 1), F.slice(earlier_quotes, 1, 1))
        )
        .filter(~equal_null("merged", "quotes"))
        .select("ticker", *_board_columns(col("merged")))
    )


def _update_board(
    warehouse: Warehouse, landed: DataFrame, _settings: Settings
) -> WriteResult:
    table = warehouse.table(QUOTE_BOARD)
    return table.upsert(compute_board_changes(table.read(), landed))


LATEST_QUOTES = StreamJob("latest-quotes", LANDED_BARS, "delivery_id", _update_board)


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay the landed bars in a sandbox and return the final quote board."""
    inputs = InputFolder(spark, data_dir)
    warehouse = sandbox(inputs)
    LATEST_QUOTES.replay(warehouse, inputs.read(LANDED_BARS), num_batches)
    return warehouse.read(QUOTE_BOARD).drop("quotes")
