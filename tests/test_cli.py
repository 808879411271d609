"""End-to-end CLI tests of the warehouse lifecycle, using synthetic data."""

import pytest

from tapehouse.cli import main
from tapehouse.schemas import (
    FACT_DAILY_MARKET,
    LANDED_BARS,
    RAW_INDICATORS,
    STOCK_METADATA,
)
from tapehouse.streaming.quotes import QUOTE_BOARD
from tests.rows import (
    answer,
    bar,
    column,
    make_landed_bar,
    history,
    listing,
    series,
    collect_tuples,
    utc,
    write_table,
)

ZERO_MINIMUM_ARGS = [
    f"--min-{name}=0"
    for name in ("stock-rows", "indicator-rows", "tickers", "indicators")
]


@pytest.fixture
def run(spark, warehouse):
    def run_command(name: str, *args, run_time: str = "2026-03-18T10:00") -> int:
        return main(
            ["--run-time", run_time, name, warehouse.root, *map(str, args)], spark
        )

    return run_command


def test_backfill_then_daily_run_then_late_data(
    spark, run, inputs, warehouse, tmp_path, capsys
):
    landing_dir = inputs(
        stock_metadata=[listing("A3.SA", "Shops")],
        landed_bars=[
            make_landed_bar("A3", "2026-03-10", 10.0, fetched="2026-03-11"),
            make_landed_bar("A3", "2026-03-17", 12.0),
        ],
    ).root
    assert run("seed", landing_dir) == 0
    assert run("backfill", landing_dir, run_time="2026-03-11T10:00") == 1
    assert run("validate") == 0 and "NOT FOUND" in capsys.readouterr().out
    assert (
        run("backfill", landing_dir, *ZERO_MINIMUM_ARGS, run_time="2026-03-11T10:00")
        == 0
    )
    assert run("daily", landing_dir) == 0
    assert column(warehouse.read(FACT_DAILY_MARKET), "daily_return") == [None, 0.2]

    (tmp_path / "A3.csv").write_text(
        "Date,Open,High,Low,Close,Volume\n2026-03-12,4,4,4,4,1\n"
    )
    assert (
        run("load", tmp_path / "A3.csv", "--kind", "bars", run_time="2026-03-18T12:00")
        == 0
    )
    assert run("merge-late", "--arrived-from", "2026-03-18T11:00") == 0
    assert run("compact") == 0 and "_batch=" in capsys.readouterr().out
    assert column(warehouse.read(FACT_DAILY_MARKET), "daily_return") == [None, -0.6, 2]
    assert run("test") == 1

    assert (
        run(
            "report",
            "base100_comparison",
            "--set",
            "since=2026-03-12",
            "--out",
            tmp_path / "out",
        )
        == 0
    )
    assert column(spark.read.parquet(str(tmp_path / "out")), "normalized_price") == [
        100,
        300,
    ]
    assert (
        run(
            "sql",
            "SELECT sector FROM dim_stock WHERE ticker = :ticker",
            "--set",
            "ticker=A3.SA",
        )
        == 0
    )
    assert "Shops" in capsys.readouterr().out


def test_imported_tables_are_validated_and_updated(
    run, inputs, warehouse, tmp_path, capsys
):
    landing_dir = inputs(
        raw_stocks=[bar("A3.SA", "2026-03-16", 0)],
        stock_metadata=[listing("A3.SA")],
        series_catalog=[series("432", "2026-01-01")],
        landed_series=[answer("432", {"2026-03-17": 14})],
        landed_fx=[{"bar_time": utc("2026-03-17 03:00"), "close_price": 5.5}],
    ).root
    assert [run("adopt", landing_dir), run("adopt", landing_dir)] == [0, 2]
    assert [run("validate"), run("check-feeds", landing_dir)] == [1, 1]
    assert (
        run("backfill-series", landing_dir, "--dry-run") == 0
        and warehouse.read(RAW_INDICATORS).isEmpty()
    )
    assert [run("backfill-series", landing_dir), run("fill-dollar", landing_dir)] == [
        0,
        0,
    ]
    assert collect_tuples(
        warehouse.read(RAW_INDICATORS), "indicator_code", "indicator_value"
    ) == [("1", 5.5), ("432", 14)]

    (tmp_path / "changes.csv").write_text("A3.SA,Renamed,,,,\n")
    assert run("load", tmp_path / "changes.csv", "--kind", "changed-listings") == 0
    assert run("seed", landing_dir, "--keep-existing") == 0
    assert collect_tuples(warehouse.read(STOCK_METADATA), "company_name") == [
        ("Renamed",)
    ]
    assert run("tables") == 0 and "ticker,trade_date" in capsys.readouterr().out


def test_validation_counts_rows_up_to_run_time_and_reports_failure(
    spark, run, inputs, tmp_path
):
    landing_dir = inputs(
        raw_stocks=[
            *history("A3.SA", "2026-06-01", [10, 11, 12]),
            bar("B3.SA", "2026-06-01", 0),
        ]
    ).root
    assert [run("adopt", landing_dir), run("refresh", run_time="2026-06-10")] == [0, 0]
    assert run("validate", "--out", tmp_path / "report", run_time="2026-06-10") == 1
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "report")),
        "table_name",
        "total_rows",
        "status",
    ) == [
        ("fact_daily_market", 3, "PASS"),
        ("raw_indicators", 0, "PASS"),
        ("raw_stocks", 4, "FAIL"),
    ]


def test_stream_resumes_after_archive_replay(run, inputs, warehouse, tmp_path):
    archive_dir = inputs(landed_bars=[make_landed_bar("A3", "2026-03-16", 8.0)]).root
    assert run("replay", archive_dir, "--job", "latest-quotes") == 0
    (tmp_path / "inbox").mkdir()
    write_table(
        tmp_path / "inbox" / "first.parquet",
        LANDED_BARS,
        [make_landed_bar("A3", "2026-03-17", 12.0)],
    )
    assert run("stream", tmp_path / "inbox", "--job", "latest-quotes") == 0
    assert collect_tuples(
        warehouse.read(QUOTE_BOARD), "ticker", "last_price", "change_pct"
    ) == [("A3.SA", 12, 50)]


def test_invalid_arguments_are_rejected(run, empty_dir):
    assert (
        run("backfill", empty_dir, "--start", "2026-02-01", "--end", "2026-01-01") == 2
    )
    assert run("backfill-series", empty_dir, "--code", "404") == 2
    assert run("report", "no_such_report") == 2
    assert run("report", "top_movers", "--set", "colour=red") == 2


def test_reports_are_listed_with_descriptions(spark, capsys):
    assert main(["reports"], spark) == 0
    assert "The biggest gainers" in capsys.readouterr().out
