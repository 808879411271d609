"""Helpers for building synthetic input rows and writing them as Parquet files."""

import itertools
import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tapehouse import schemas

INPUT_TABLES = (
    schemas.LANDED_BARS,
    schemas.LANDED_SERIES,
    schemas.LANDED_FX,
    schemas.LISTING_LINES,
    *schemas.RAW_TABLES,
    *schemas.SEED_TABLES,
)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    schemas.PRICE_TYPE: pa.decimal128(12, 4),
    schemas.VALUE_TYPE: pa.decimal128(18, 6),
}

_ids = itertools.count(1)


def day(value: str | date) -> date:
    return date.fromisoformat(value) if isinstance(value, str) else value


def utc(value: str | date | None) -> datetime | None:
    return (
        None
        if value is None
        else datetime.fromisoformat(str(value)).replace(tzinfo=UTC)
    )


def weekdays(start: str | date, count: int) -> list[date]:
    dates = (day(start) + timedelta(days=offset) for offset in itertools.count())
    return list(itertools.islice((dt for dt in dates if dt.weekday() < 5), count))


def _decimal(value: float | None, scale: int) -> Decimal | None:
    return None if value is None else Decimal(f"{value:.{scale}f}")


def bar(
    ticker: str,
    trade_date: str | date,
    close: float | None,
    loaded: str | date | None = None,
    **overrides,
) -> dict:
    """Build a raw stock row. All prices default to `close` unless overridden."""
    row = {
        **dict.fromkeys((*schemas.OHLC, "adj_close"), close),
        "volume": 100,
        **overrides,
    }
    prices = {
        name: _decimal(value, 4) for name, value in row.items() if name != "volume"
    }
    return (
        row
        | prices
        | {
            "bar_id": next(_ids),
            "ticker": ticker,
            "trade_date": day(trade_date),
            "loaded_at": utc(loaded),
        }
    )


def history(ticker: str, start: str | date, closes: list[float]) -> list[dict]:
    """Build raw stock rows for consecutive weekdays."""
    return [
        bar(ticker, trade_date, close)
        for trade_date, close in zip(weekdays(start, len(closes)), closes, strict=True)
    ]


def make_observation(
    code: str,
    ref_date: str | date,
    value: float | None,
    loaded: str | date | None = None,
    **overrides,
) -> dict:
    row = {
        "obs_id": next(_ids),
        "indicator_code": code,
        "ref_date": day(ref_date),
        "indicator_value": _decimal(value, 6),
    }
    return row | {"frequency": "daily", "loaded_at": utc(loaded)} | overrides


def make_landed_bar(
    symbol: str | None,
    trade_date: str | date | None,
    close: float | None,
    fetched: str = "2026-03-18 09:00",
    **overrides,
) -> dict:
    """Build a landed bar row. All prices default to `close` unless overridden."""
    row = {
        "delivery_id": next(_ids),
        "symbol": symbol,
        "bar_time": trade_date and utc(f"{trade_date} 03:00"),
        "volume": 100,
    }
    return (
        row
        | dict.fromkeys((*schemas.OHLC, "adj_close"), close)
        | {"fetched_at": utc(fetched)}
        | overrides
    )


def answer(
    code: str,
    payload: dict | str | None,
    fetched: str = "2026-03-18 09:00",
    status: int | None = 200,
) -> dict:
    """Build a landed API response row. A date-to-value dict is serialized as JSON records; other payloads are used verbatim."""
    if isinstance(payload, dict):
        payload = json.dumps(
            [
                {"data": f"{day(ref_date):%d/%m/%Y}", "valor": str(value)}
                for ref_date, value in payload.items()
            ]
        )
    row = {
        "response_id": next(_ids),
        "indicator_code": code,
        "fetched_at": utc(fetched),
    }
    return row | {"http_status": status, "payload": payload}


def listing(
    ticker: str, sector: str | None = None, subsector: str | None = None, **overrides
) -> dict:
    return {
        "ticker": ticker,
        "company_name": f"{ticker} Co",
        "sector": sector,
        "subsector": subsector,
    } | overrides


def line(text: str | None) -> dict:
    return {"line_id": next(_ids), "file_name": "listings.csv", "line_text": text}


def series(code: str, start: str | None = None, **overrides) -> dict:
    return {
        "indicator_code": code,
        "indicator_name": f"Series {code}",
        "first_date": start and day(start),
    } | overrides


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to `data_dir`. Tables not passed in `tables` are written empty."""
    for spec in INPUT_TABLES:
        write_table(data_dir / f"{spec.name}.parquet", spec, tables.pop(spec.name, []))
    assert not tables, f"Unknown tables: {list(tables)}"
    return str(data_dir)


def write_table(path: Path, spec: schemas.TableSpec, rows: list[dict]) -> None:
    lineage_columns = [name for name in spec.optional if name.endswith("_id")]
    schema = pa.schema(
        [
            (name, ARROW_TYPES[dtype])
            for name, dtype in spec.columns.items()
            if name not in lineage_columns
        ]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (default: all) as sorted tuples. Convert decimals to floats and dates to ISO strings for concise assertions."""

    def normalize_value(value: object) -> object:
        if isinstance(value, Decimal):
            return float(value)
        return value.isoformat() if isinstance(value, date) else value

    columns = columns or df.columns
    return [
        tuple(map(normalize_value, row))
        for row in df.select(*columns).orderBy(*columns).collect()
    ]


def column(df: DataFrame, name: str, order: str = "trade_date") -> list:
    return [value for _, value in collect_tuples(df, order, name)]
