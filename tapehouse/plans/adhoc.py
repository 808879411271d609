"""Ad hoc SQL queries against the raw tables and the star schema."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tapehouse.market import MaterializedMarket, Market, open_market
from tapehouse.models.calendar import build_date_dimension, with_period_boundary_flags
from tapehouse.models.dimensions import build_indicator_dimension, build_stock_dimension
from tapehouse.models.facts import build_daily_facts, build_fact_sessions
from tapehouse.plans.builds import load_built_models
from tapehouse.runtime import run_in_parallel, estimate_num_partitions
from tapehouse.schemas import (
    DIM_DATE,
    DIM_INDICATOR,
    DIM_STOCK,
    FACT_DAILY_MARKET,
    RAW_TABLES,
    SERIES_CATALOG,
)
from tapehouse.settings import DEFAULTS, Settings

SECTOR_QUARTERS_SQL = """
    SELECT s.sector, d.year, d.quarter,
           count(*) AS fact_count,
           avg(f.daily_return) * 100 AS avg_daily_return_pct
    FROM fact_daily_market f
    JOIN dim_stock s USING (stock_id)
    JOIN dim_date d USING (date_id)
    WHERE f.trade_date >= :since
    GROUP BY s.sector, d.year, d.quarter
"""


def get_queryable_tables(market: Market) -> dict[str, DataFrame]:
    """Return all queryable tables by name, adding quarter-end and year-end flags to the date dimension."""
    tables = (
        load_built_models(market.tables, market.settings)
        if isinstance(market, MaterializedMarket)
        else _build_star_schema_views(market)
    )
    return tables | {DIM_DATE.name: with_period_boundary_flags(tables[DIM_DATE.name])}


def _build_star_schema_views(market: Market) -> dict[str, DataFrame]:
    """Build the star schema as views over the raw tables, for directories where it is not materialized."""
    stock_dim, indicator_dim, num_partitions = run_in_parallel(
        market.tables.spark,
        lambda: build_stock_dimension(market.bars, market.listings),
        lambda: build_indicator_dimension(
            market.observations, market.tables.read(SERIES_CATALOG)
        ),
        lambda: estimate_num_partitions(market.bars),
    )
    sessions = build_fact_sessions(market.bars, market.holidays, num_partitions)
    return {spec.name: market.tables.read(spec) for spec in RAW_TABLES} | {
        DIM_DATE.name: build_date_dimension(market.holidays, market.settings.calendar),
        DIM_STOCK.name: stock_dim,
        DIM_INDICATOR.name: indicator_dim,
        FACT_DAILY_MARKET.name: build_daily_facts(
            sessions, num_partitions, stock_dim, stock_dim.count(), market.context()
        ),
    }


def adhoc_warehouse_query(
    spark: SparkSession,
    data_dir: str,
    statement: str | None = None,
    parameters: Mapping[str, Any] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run a Spark SQL statement, binding its `:name` markers to `parameters` without string interpolation.

    Defaults to `SECTOR_QUARTERS_SQL`: the past year's mean daily return by sector and quarter.
    """
    if statement is None:
        statement = SECTOR_QUARTERS_SQL
        parameters = {"since": settings.start_of("1Y"), **(parameters or {})}
    for name, df in get_queryable_tables(
        open_market(spark, data_dir, settings)
    ).items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=dict(parameters or {}))
