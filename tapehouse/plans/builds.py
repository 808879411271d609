"""Build the star schema from the raw tables and run data tests on it."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tapehouse.market import Market
from tapehouse.models.calendar import build_date_dimension
from tapehouse.models.dimensions import (
    build_indicator_dimension,
    summarize_stock_ids,
    build_stock_dimension,
)
from tapehouse.models.economy import indicators_by_date
from tapehouse.models.facts import (
    FACT_MEASURES,
    build_daily_facts,
    compute_session_measures,
    partition_and_sort_by_ticker,
)
from tapehouse.models.measures import (
    build_returns_model,
    build_volatility_model,
    volatility_row_counts,
)
from tapehouse.models.staging import with_intraday_moves
from tapehouse.plans.tails import BAR_TAIL, OBSERVATION_TAIL, Abridged
from tapehouse.quality.data_tests import (
    VOLATILITY_COUNTS,
    evaluate_tests,
    failed_tests,
    standard_tests,
)
from tapehouse.quality.verdicts import require_no_failure
from tapehouse.runtime import held_in_place, run_in_parallel, estimate_num_partitions
from tapehouse.schemas import (
    DATA_TEST_RESULTS,
    DIM_DATE,
    DIM_INDICATOR,
    DIM_STOCK,
    FACT_COLUMNS,
    FACT_DAILY_MARKET,
    MARKET_HOLIDAYS,
    MART_TABLES,
    RAW_INDICATORS,
    RAW_STOCKS,
    RAW_TABLES,
    SERIES_CATALOG,
    STOCK_METADATA,
)
from tapehouse.settings import DEFAULTS, Settings
from tapehouse.sources.files import InputFolder
from tapehouse.sources.table import WriteResult
from tapehouse.sources.warehouse import Warehouse, open_tables, sandbox

log = logging.getLogger(__name__)

FACT_INPUTS = (*RAW_TABLES, MARKET_HOLIDAYS)
STAR_INPUTS = (*FACT_INPUTS, STOCK_METADATA, SERIES_CATALOG)

LAYERS = {
    "staging": ("stage_stock_bars", "stage_indicators"),
    "intermediate": ("stock_returns", "stock_volatility", "market_indicators_daily"),
    "marts": tuple(spec.name for spec in MART_TABLES),
}


def build_view_models(market: Market) -> dict[str, DataFrame]:
    """Build the staging and intermediate models, plus a summary for the data tests. None are materialized."""
    return {
        "stage_stock_bars": with_intraday_moves(market.bars),
        "stage_indicators": market.observations,
        "stock_returns": build_returns_model(market.bars),
        "stock_volatility": build_volatility_model(market.bars),
        VOLATILITY_COUNTS: volatility_row_counts(market.bars),
        "market_indicators_daily": indicators_by_date(
            market.observations, market.settings
        ),
    }


def load_built_models(
    warehouse: Warehouse, settings: Settings = DEFAULTS
) -> dict[str, DataFrame]:
    """Return the raw tables, view models and stored marts by name. The marts must already be built."""
    if missing_marts := [
        spec.name for spec in MART_TABLES if not warehouse.table(spec).exists()
    ]:
        raise FileNotFoundError(
            f"{warehouse.root} has no {', '.join(missing_marts)}; build them with a full refresh"
        )
    stored_tables = {
        spec.name: warehouse.read(spec) for spec in (*RAW_TABLES, *MART_TABLES)
    }
    return stored_tables | build_view_models(Market(warehouse, settings))


def write_date_dimension(warehouse: Warehouse, market: Market) -> WriteResult:
    return warehouse.table(DIM_DATE).replace(
        build_date_dimension(market.holidays, market.settings.calendar)
    )


def write_indicator_dimension(
    warehouse: Warehouse, market: Market, afresh: bool = False
) -> WriteResult:
    """Rebuild the indicator dimension from each series' latest observation, which is persisted between runs."""
    latest_df = (
        Abridged(
            warehouse, OBSERVATION_TAIL, market.settings.as_of, market.settings, afresh
        )
        .store_tail()
        .rows
    )
    return warehouse.table(DIM_INDICATOR).replace(
        build_indicator_dimension(latest_df, warehouse.read(SERIES_CATALOG))
    )


def write_stock_dimension(warehouse: Warehouse, bars: DataFrame) -> WriteResult:
    """Rebuild the stock dimension, preserving existing surrogate keys."""
    table = warehouse.table(DIM_STOCK)
    existing_dim = table.read() if table.exists() else None
    return table.replace(
        build_stock_dimension(
            bars, warehouse.read(STOCK_METADATA), existing_dim, table.version() + 1
        )
    )


def rebuild_facts(
    warehouse: Warehouse, market: Market, raw_bar_count: int | None = None
) -> WriteResult:
    """Regenerate the stock surrogate keys and overwrite the fact table and the stock dimension.

    The facts take far longer and are written first. They store a fingerprint of the keys, so if the job fails
    between the two writes, later appends and merges detect the mismatch and fail until it is rerun.

    Passing `raw_bar_count` skips the scan that estimates the partition count. It does not affect the results.
    """
    num_partitions = estimate_num_partitions(market.bars, at_most=raw_bar_count)
    with held_in_place(
        partition_and_sort_by_ticker(market.bars, num_partitions)
    ) as sorted_bars:
        raw_bars = Abridged(
            warehouse,
            BAR_TAIL,
            market.served_from(sorted_bars).latest_date,
            market.settings,
            afresh=True,
        )
        stock_dim, _ = run_in_parallel(
            warehouse.spark,
            lambda: build_stock_dimension(sorted_bars, market.listings),
            # The tail must match its raw table version. Spark reuses the cached bars unless `market` is older.
            lambda: raw_bars.store_tail(
                partition_and_sort_by_ticker(raw_bars.rows, num_partitions)
            ),
        )
        id_summary = summarize_stock_ids(stock_dim)
        sessions = compute_session_measures(
            sorted_bars, market.holidays, *FACT_MEASURES
        )
        facts = build_daily_facts(
            sessions, num_partitions, stock_dim, id_summary.count, market.context()
        )
        audit_cols = {"build_no": lit(1), "numbering": lit(id_summary.fingerprint)}
        write_result = warehouse.table(FACT_DAILY_MARKET).replace(
            facts.withColumns(audit_cols), rebalance=False
        )
    warehouse.table(DIM_STOCK).replace(stock_dim)
    return write_result


def rebuild_marts(
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    raw_bar_count: int | None = None,
) -> WriteResult:
    """Overwrite all marts and return the fact table's write result. See `rebuild_facts` for `raw_bar_count`."""
    market = Market(warehouse, settings)
    facts_result, *_ = run_in_parallel(
        warehouse.spark,
        lambda: rebuild_facts(warehouse, market, raw_bar_count),
        lambda: write_date_dimension(warehouse, market),
        lambda: write_indicator_dimension(warehouse, market, afresh=True),
    )
    return facts_result


def full_refresh(warehouse: Warehouse, settings: Settings = DEFAULTS) -> DataFrame:
    """Rebuild the marts, register all models as temporary views, and describe each one."""
    rebuild_marts(warehouse, settings)
    for name, df in load_built_models(warehouse, settings).items():
        df.createOrReplaceTempView(name)
    return describe_models(warehouse.spark)


def describe_models(spark: SparkSession) -> DataFrame:
    """Return each model's layer, row count and columns. The count and columns are null for unregistered models."""

    def describe(model: str, layer: str) -> DataFrame:
        labels = {
            "model": model,
            "layer": layer,
            "materialization": "table" if layer == "marts" else "view",
        }
        label_cols = [lit(value).alias(name) for name, value in labels.items()]
        if not spark.catalog.tableExists(model):
            return spark.range(1).select(
                *label_cols,
                lit(None).alias("row_count"),
                lit(None).alias("column_names"),
            )
        df = spark.table(model)
        return df.agg(
            *label_cols,
            count("*").alias("row_count"),
            lit(",".join(df.columns)).alias("column_names"),
        )

    return reduce(
        DataFrame.union,
        (
            describe(model, layer)
            for layer, models in LAYERS.items()
            for model in models
        ),
    )


def run_data_tests(warehouse: Warehouse, settings: Settings = DEFAULTS) -> list[str]:
    """Run the standard tests, upsert their results with the run timestamp, and return the failures."""
    results = evaluate_tests(
        standard_tests(settings), load_built_models(warehouse, settings)
    )
    timestamped_results = results.withColumn("run_time", lit(settings.run_time))
    failures = failed_tests(
        warehouse.table(DATA_TEST_RESULTS).upsert(timestamped_results).rows
    )
    for failure in failures:
        log.warning("Data test failed: %s", failure)
    return failures


def dim_date(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the date dimension in a sandbox and return it."""
    warehouse = sandbox(InputFolder(spark, data_dir), MARKET_HOLIDAYS)
    return write_date_dimension(warehouse, Market(warehouse, settings)).rows


def dim_stock(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the stock dimension in a sandbox and return each traded ticker with its surrogate key and attributes."""
    warehouse = sandbox(InputFolder(spark, data_dir), RAW_STOCKS, STOCK_METADATA)
    return write_stock_dimension(warehouse, Market(warehouse, settings).bars).rows.drop(
        "first_build"
    )


def dim_indicator(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the indicator dimension in a sandbox and return each series in use with its key and attributes."""
    warehouse = sandbox(InputFolder(spark, data_dir), RAW_INDICATORS, SERIES_CATALOG)
    return write_indicator_dimension(warehouse, Market(warehouse, settings)).rows


def fact_daily_market(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the full fact table in a sandbox and return it."""
    warehouse = sandbox(InputFolder(spark, data_dir), *FACT_INPUTS)
    return rebuild_facts(warehouse, Market(warehouse, settings)).rows.select(
        *FACT_COLUMNS
    )


def warehouse_full_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build all nine models in a sandbox and return a summary of each."""
    return full_refresh(sandbox(InputFolder(spark, data_dir), *STAR_INPUTS), settings)


def data_test_suite(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the standard test results for a built warehouse. For input files, build the marts in a sandbox first.

    With `strict`, raises `CheckFailed` if any test fails, after all of them have run.
    """
    warehouse = open_tables(spark, data_dir)
    if isinstance(warehouse, InputFolder):
        warehouse = sandbox(warehouse, *STAR_INPUTS)
        rebuild_marts(warehouse, settings)
    results = evaluate_tests(
        standard_tests(settings), load_built_models(warehouse, settings)
    )
    return require_no_failure(results) if strict else results
