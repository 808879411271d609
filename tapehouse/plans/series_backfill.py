"""Backfill the configured series from their first dates, batched into windows of one or more years."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    least,
    lit,
    sequence,
    when,
)

from tapehouse.functions.dates import years_between
from tapehouse.ingest.series import (
    BY_FETCH_TIME,
    to_raw_rows,
    parse_and_validate_records,
    quarantine_records,
    filter_valid_records,
)
from tapehouse.operators.keys import repartition_for_write, first_per_key
from tapehouse.runtime import cached, run_in_parallel, new_scratch_path
from tapehouse.schemas import (
    LANDED_SERIES,
    OBSERVATION_KEY,
    RAW_INDICATORS,
    SERIES_CATALOG,
)
from tapehouse.settings import DEFAULTS, Settings
from tapehouse.sources.files import InputFolder
from tapehouse.sources.warehouse import Warehouse, open_tables, sandbox

log = logging.getLogger(__name__)

# Tags rows written by this job, so a resumed run also reports the rows inserted by the interrupted run.
BACKFILL_SOURCE = "central_bank_backfill"

WINDOW_YEARS = 5
MINUTES_PER_BATCH = (2, 5)


def _window_stride_days(window_years: int) -> int:
    """Return the number of days between consecutive window starts. Both window bounds are inclusive."""
    if window_years < 1:
        raise ValueError("A window must be at least one year long")
    return 365 * window_years + 1


def _window_number(date_col: Column, window_years: int) -> Column:
    return (
        floor(datediff(date_col, "first_date") / _window_stride_days(window_years)) + 1
    ).cast("int")


def plan_windows(
    catalog: DataFrame, as_of: date, window_years: int = WINDOW_YEARS
) -> DataFrame:
    """Return numbered, non-overlapping windows covering each series from its first date through `as_of`."""
    stride = _window_stride_days(window_years)
    window_numbers = sequence(lit(1), _window_number(lit(as_of), window_years))
    window_start = date_add("first_date", (col("window_no") - 1) * stride)
    windows = catalog.filter(col("first_date") <= as_of).withColumn(
        "window_no", explode(window_numbers)
    )
    return windows.select(
        "indicator_code",
        "window_no",
        window_start.alias("window_start"),
        least(date_add(window_start, stride - 1), lit(as_of)).alias("window_end"),
    )


def backfill_series(
    warehouse: Warehouse,
    landed_df: DataFrame,
    code: str | None = None,
    window_years: int = WINDOW_YEARS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load all configured series, or the one named by `code`, and report on every window.

    The n-th windows of all series are loaded as one batch and committed before the next batch starts. A
    restarted run skips rows that are already committed and loads the rest.
    """
    catalog = warehouse.read(SERIES_CATALOG)
    if code is not None:
        catalog = catalog.filter(col("indicator_code") == code)
        landed_df = landed_df.filter(col("indicator_code") == code)
        if catalog.isEmpty():
            raise ValueError(f"The catalog has no series {code!r}")
    windows = plan_windows(catalog, settings.as_of, window_years)
    table = warehouse.table(RAW_INDICATORS)

    with cached(parse_and_validate_records(landed_df)) as records:
        candidates = _assign_records_to_windows(
            records, catalog, table.read(), settings.as_of, window_years
        )
        staged_df, _ = run_in_parallel(
            warehouse.spark,
            lambda: _stage_by_window(candidates),
            lambda: quarantine_records(warehouse, records),
        )
    pending_df = staged_df.filter("is_pending")
    for window_no in sorted(
        row.window_no for row in pending_df.select("window_no").distinct().collect()
    ):
        batch_df = pending_df.filter(col("window_no") == window_no)
        write_result = table.append(
            to_raw_rows(batch_df, catalog, settings.run_time, BACKFILL_SOURCE)
        )
        log.info("Window %d: inserted %d observations", window_no, write_result.count)
    return _build_window_report(windows, staged_df)


def _assign_records_to_windows(
    records: DataFrame,
    catalog: DataFrame,
    existing_df: DataFrame,
    as_of: date,
    window_years: int,
) -> DataFrame:
    """Deduplicate valid records by key, assign them to windows, and flag those already backfilled or pending."""
    deduplicated_df = first_per_key(
        filter_valid_records(records), OBSERVATION_KEY, BY_FETCH_TIME
    )
    is_backfilled = bool_or(col("source_name").eqNullSafe(BACKFILL_SOURCE))
    existing_keys = existing_df.groupBy(*OBSERVATION_KEY).agg(
        is_backfilled.alias("is_ours")
    )
    ref_date = col("ref_date")
    return (
        deduplicated_df.join(existing_keys, list(OBSERVATION_KEY), "left")
        .join(catalog.select("indicator_code", "first_date"), "indicator_code")
        .filter(ref_date.between(col("first_date"), as_of))
        .withColumns(
            {
                "is_pending": col("is_ours").isNull(),
                "window_no": _window_number(ref_date, window_years),
            }
        )
    )


def _stage_by_window(records: DataFrame) -> DataFrame:
    """Stage records in shared scratch storage, partitioned by window so each commit reads only one partition."""
    staging_path = new_scratch_path(records.sparkSession, "series-windows")
    repartition_for_write(records, "window_no", ["indicator_code"]).write.parquet(
        staging_path, partitionBy="window_no"
    )
    return records.sparkSession.read.schema(records.schema).parquet(staging_path)


def _build_window_report(windows: DataFrame, staged_df: DataFrame) -> DataFrame:
    counts = staged_df.groupBy("indicator_code", "window_no").agg(
        count("*").alias("dates_found"),
        count_if(col("is_pending") | col("is_ours")).alias("rows_inserted"),
    )
    report = windows.join(counts, ["indicator_code", "window_no"], "left").fillna(0)
    return report.withColumn(
        "status", when(col("dates_found") > 0, "loaded").otherwise("empty")
    )


def estimate_backfill(
    catalog: DataFrame, as_of: date, window_years: int = WINDOW_YEARS
) -> DataFrame:
    """Estimate the number of requests per series, with the overall total and duration range on every row."""
    years = years_between(col("first_date"), lit(as_of))
    series = catalog.filter(col("first_date").isNotNull()).select(
        "indicator_code",
        "first_date",
        years.alias("years_of_data"),
        ((years / window_years).cast("int") + 1).alias("batches"),
    )
    total_batches, (min_minutes, max_minutes) = col("total_batches"), MINUTES_PER_BATCH
    estimates = series.withColumn(
        "total_batches", series.agg(F.sum("batches")).scalar()
    )
    return estimates.withColumns(
        {
            "min_minutes": total_batches * min_minutes,
            "max_minutes": total_batches * max_minutes,
        }
    )


def batched_series_backfill(
    spark: SparkSession,
    data_dir: str,
    code: str | None = None,
    window_years: int = WINDOW_YEARS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill the series into a sandbox copy of the raw indicator table and report on every window."""
    inputs = InputFolder(spark, data_dir)
    warehouse = sandbox(inputs, RAW_INDICATORS, SERIES_CATALOG)
    return backfill_series(
        warehouse, inputs.read(LANDED_SERIES, verify=True), code, window_years, settings
    )


def backfill_dry_run(
    spark: SparkSession,
    data_dir: str,
    window_years: int = WINDOW_YEARS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate the time to fetch the full history of all configured series, without loading any data."""
    return estimate_backfill(
        open_tables(spark, data_dir).read(SERIES_CATALOG), settings.as_of, window_years
    )
