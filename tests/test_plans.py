"""Tests for end-to-end jobs: quality gates, idempotency, and recovery after a failure."""

from dataclasses import replace

import pytest

from tapehouse.market import Market
from tapehouse.plans.adhoc import adhoc_warehouse_query
from tapehouse.plans.builds import (
    STAR_INPUTS,
    rebuild_facts,
    write_indicator_dimension,
)
from tapehouse.plans.period_reports import publish_reports
from tapehouse.plans.runs import validate_date_range, run_backfill, run_daily
from tapehouse.plans.series_backfill import backfill_series
from tapehouse.quality.gates import Minimums
from tapehouse.schemas import (
    BAR_CORRECTIONS,
    DATA_TEST_RESULTS,
    DIM_STOCK,
    FACT_DAILY_MARKET,
    LANDED_BARS,
    LANDED_SERIES,
    MART_TABLES,
    QUARANTINE_TABLES,
    RAW_INDICATORS,
    RAW_STOCKS,
    RAW_TABLES,
)
from tapehouse.settings import DEFAULTS, DateRange
from tapehouse.sources.files import InputFolder
from tapehouse.sources.warehouse import sandbox
from tests.outages import outage
from tests.rows import (
    answer,
    bar,
    day,
    make_landed_bar,
    history,
    listing,
    make_observation,
    series,
    collect_tuples,
    utc,
)

ZERO_MINIMUMS = Minimums(0, 0, 0, 0)
BUILD_DEPENDENT_COLUMNS = ("stock_id", "build_no", "numbering")
NEW_YEAR = utc("2026-01-01")


@pytest.fixture
def landing(inputs):
    return inputs(
        raw_stocks=[bar("M3.SA", "2026-03-12", 10), bar("M3.SA", "2026-03-16", 20)],
        raw_indicators=[make_observation("432", "2026-03-16", 14)],
        stock_metadata=[listing("A3.SA", "Shops")],
        landed_bars=[
            make_landed_bar("M3", "2026-03-13", 16.0),
            make_landed_bar("M3", "2026-03-17", 22.0),
            make_landed_bar("A3", "2026-03-17", 5.0),
            make_landed_bar("A3", "2026-03-10", 4.0),
            make_landed_bar("A3", "2026-03-18", 6.0, fetched="2026-03-17 09:00"),
            make_landed_bar("A3", None, 5.0),
        ],
        landed_series=[
            answer("432", {"2026-03-17": 13}),
            answer("1", None, status=None),
        ],
    )


def built(folder: InputFolder):
    warehouse = sandbox(folder, *STAR_INPUTS)
    rebuild_facts(warehouse, Market(warehouse))
    return warehouse


def snapshot_warehouse(warehouse) -> dict:
    specs = (*RAW_TABLES, *QUARANTINE_TABLES, *MART_TABLES, DATA_TEST_RESULTS)
    return {
        spec.name: sorted(
            map(str, warehouse.read(spec).drop("bar_id", "obs_id").collect())
        )
        for spec in specs
    }


def test_daily_run_appends_new_dates_and_is_resumable_and_idempotent(landing):
    baseline, retried = built(landing), built(landing)
    report = run_daily(baseline, landing, DEFAULTS.run_time)
    assert report.succeeded and report.loads["stocks"].inserted.count == 3
    assert collect_tuples(
        baseline.read(FACT_DAILY_MARKET),
        "stock_id",
        "ticker",
        "trade_date",
        "daily_return",
        "selic_rate",
    ) == [
        (1, "M3.SA", "2026-03-12", None, None),
        (1, "M3.SA", "2026-03-16", 1.0, 14),
        (1, "M3.SA", "2026-03-17", 0.1, 13),
        (2, "A3.SA", "2026-03-17", None, 13),
    ]
    assert baseline.read(DATA_TEST_RESULTS).count() == 39

    for table in (RAW_STOCKS, FACT_DAILY_MARKET):
        with outage(table):
            run_daily(retried, landing, DEFAULTS.run_time)
    assert [
        run_daily(retried, landing, DEFAULTS.run_time).facts.count for _ in range(2)
    ] == [2, 0]
    assert snapshot_warehouse(retried) == snapshot_warehouse(baseline)


def test_daily_run_without_bars_fails_quality_gate(landing):
    warehouse = sandbox(landing, *STAR_INPUTS)
    report = run_daily(warehouse, landing, utc("2026-03-20 10:00"))
    assert (report.gate, report.succeeded, report.facts.count) == ("FAIL", False, 0)
    assert not any(warehouse.table(spec).exists() for spec in MART_TABLES)


def test_backfill_fills_gaps_and_resumes_after_failure(landing):
    baseline = sandbox(landing, *RAW_TABLES)
    retried = sandbox(landing, *RAW_TABLES)
    report = run_backfill(baseline, landing, DEFAULTS.history, minimums=ZERO_MINIMUMS)
    assert collect_tuples(
        report.facts.rows.filter("date_id = 20260316"), "daily_return"
    ) == [(0.25,)]
    stocks = collect_tuples(baseline.read(DIM_STOCK), "stock_id", "ticker", "sector")
    assert stocks == [(1, "A3.SA", "Shops"), (2, "M3.SA", "Other")]

    with outage(FACT_DAILY_MARKET):
        run_backfill(retried, landing, DEFAULTS.history, minimums=ZERO_MINIMUMS)
    run_backfill(retried, landing, DEFAULTS.history, minimums=ZERO_MINIMUMS)
    assert snapshot_warehouse(retried) == snapshot_warehouse(baseline)


def test_validates_backfill_date_range():
    today = day("2026-03-18")
    assert (
        validate_date_range(DateRange(day("2000-01-01"), day("2030-01-01")), today).end
        == today
    )
    for start, end in [("2026-01-02", "2026-01-01"), ("1999-12-31", "2026-01-01")]:
        with pytest.raises(ValueError, match="The range starts"):
            validate_date_range(DateRange(day(start), day(end)), today)


def test_indicator_dimension_handles_new_and_late_observations(inputs, warehouse):
    existing = [
        make_observation("7", "2026-03-02", 1, unit="old"),
        make_observation("8", "2026-03-02", 1, unit="kept"),
    ]
    warehouse.adopt(
        inputs(
            raw_indicators=[
                *existing,
                make_observation("9", "2026-03-17", 1, unit="ahead"),
            ]
        ),
        *STAR_INPUTS,
    )
    write_indicator_dimension(
        warehouse, Market(warehouse, replace(DEFAULTS, as_of=day("2026-03-10")))
    )
    incoming = [
        ("6", "2016-01-04", "late"),
        ("7", "2026-03-03", "new"),
        ("8", "2026-03-01", "older"),
    ]
    rows = [
        make_observation(code, ref_date, 1, unit=unit)
        for code, ref_date, unit in incoming
    ]
    warehouse.table(RAW_INDICATORS).append(
        inputs(raw_indicators=rows).read(RAW_INDICATORS)
    )
    series_units = collect_tuples(
        write_indicator_dimension(warehouse, Market(warehouse)).rows,
        "indicator_code",
        "unit",
    )
    assert series_units == [("6", "late"), ("7", "new"), ("8", "kept"), ("9", "ahead")]


def test_publish_reports_overwrites_previous_range(landing, warehouse):
    first, last = day("2026-03-12"), day("2026-03-16")
    publish_reports(warehouse, Market(landing), DateRange(first, last))
    reports = publish_reports(warehouse, Market(landing), DateRange(last, last))
    assert (
        warehouse.table_names() == sorted(f"report_{name}" for name in reports)
        and len(reports) == 8
    )
    assert collect_tuples(
        reports["cumulative_returns"], "daily_return_pct", "cumulative_return_pct"
    ) == [(100, 0)]
    assert collect_tuples(reports["stock_screener"], "company_name") == [("M3 S.A.",)]
    with pytest.raises(ValueError, match="after its end"):
        publish_reports(warehouse, Market(landing), DateRange(last, first))


@pytest.fixture
def old_series(inputs):
    return inputs(
        series_catalog=[series("1", "2016-03-18"), series("2", "2025-01-01")],
        raw_indicators=[make_observation("1", "2016-03-18", 1)],
        landed_series=[
            answer(
                "1",
                {
                    "2016-03-17": 1,
                    "2016-03-18": 1,
                    "2021-03-17": 2,
                    "2021-03-18": 3,
                    "2026-03-18": 4,
                },
            ),
            answer("1", "<html>"),
            answer("2", {"2025-06-01": 5}),
        ],
    )


def test_resumed_series_backfill_produces_same_table_and_report(old_series):
    warehouse = sandbox(old_series, *STAR_INPUTS)
    landed_df = old_series.read(LANDED_SERIES)
    with outage(RAW_INDICATORS, after=1):
        backfill_series(warehouse, landed_df)
    assert warehouse.read(RAW_INDICATORS).count() == 3

    assert collect_tuples(backfill_series(warehouse, landed_df)) == [
        ("1", 1, "2016-03-18", "2021-03-17", 2, 1, "loaded"),
        ("1", 2, "2021-03-18", "2026-03-17", 1, 1, "loaded"),
        ("1", 3, "2026-03-18", "2026-03-18", 1, 1, "loaded"),
        ("2", 1, "2025-01-01", "2026-03-18", 1, 1, "loaded"),
    ]
    assert collect_tuples(warehouse.read(RAW_INDICATORS), "indicator_value") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_backfills_single_series_with_custom_window_length(old_series):
    warehouse = sandbox(old_series, *STAR_INPUTS)
    landed_df = old_series.read(LANDED_SERIES)
    report_df = backfill_series(warehouse, landed_df, code="2", window_years=1)
    assert collect_tuples(report_df, "window_start", "status") == [
        ("2025-01-01", "loaded"),
        ("2026-01-02", "empty"),
    ]
    with pytest.raises(ValueError, match="no series '3'"):
        backfill_series(warehouse, landed_df, code="3")


def test_query_parameters_prevent_sql_injection(spark, landing):
    def count_rows(ticker: str) -> int:
        statement = "SELECT count(*) FROM raw_stocks JOIN dim_stock USING (ticker) WHERE ticker = :ticker"
        return adhoc_warehouse_query(
            spark, landing.root, statement, {"ticker": ticker}
        ).first()[0]

    # The second value simulates a SQL injection attempt.
    assert (count_rows("M3.SA"), count_rows("' OR '1' = '1")) == (2, 0)
