"""Tests for ingestion. All landed rows are synthetic, and many are deliberately malformed."""

import csv
import io
import math
import random

import pytest
from pyspark.sql.functions import col
from tapehouse.ingest.fx import load_usd_fallback
from tapehouse.ingest.listings import (
    add_listings,
    parse_and_validate_lines,
    update_listings,
)
from tapehouse.ingest.series import parse_and_validate_records, load_series
from tapehouse.schemas import (
    LANDED_BARS,
    LANDED_FX,
    LANDED_SERIES,
    LISTING_LINES,
    RAW_INDICATORS,
    REJECTED_LISTINGS,
    REJECTED_SERIES,
    SERIES_CATALOG,
    STOCK_METADATA,
)
from tapehouse.settings import DEFAULTS
from tapehouse.sources.warehouse import sandbox
from tests.rows import (
    answer,
    line,
    listing,
    make_observation,
    series,
    collect_tuples,
    utc,
)

NOW = DEFAULTS.run_time


def test_load_series_is_idempotent_and_enriches_from_catalog(inputs):
    source = inputs(
        raw_indicators=[make_observation("432", "2026-03-16", None)],
        series_catalog=[series("432", unit="% a year", frequency="daily")],
        landed_series=[
            answer(
                "432", {"2026-03-16": 14, "2026-03-17": 15}, fetched="2026-03-18 09:00"
            ),
            answer("432", {"2026-03-17": 14.5}, fetched="2026-03-18 08:00"),
            answer("9", '[{"data":"x"},{"data":"17/03/2026","valor":1}]'),
            answer("9", "<html>", status=503),
        ],
    )
    warehouse = sandbox(source, RAW_INDICATORS, SERIES_CATALOG)
    results = [
        load_series(warehouse, source.read(LANDED_SERIES), NOW) for _ in range(2)
    ]

    assert [
        (result.inserted.count, result.quarantined.count) for result in results
    ] == [(2, 2), (0, 0)]
    inserted_df = results[0].inserted.rows
    assert collect_tuples(
        inserted_df,
        "indicator_code",
        "indicator_value",
        "unit",
        "frequency",
        "source_name",
    ) == [
        ("432", 14.5, "% a year", "daily", "central_bank"),
        ("9", 1, "", "unknown", "central_bank"),
    ]
    quarantined = collect_tuples(
        warehouse.read(REJECTED_SERIES), "record_no", "reason", "rejected_text"
    )
    assert quarantined == [(0, "bad_status", "<html>"), (1, "bad_date", '{"data":"x"}')]


@pytest.mark.parametrize(
    ("payload", "expected"),
    [
        (
            '[{"data":"01/01/2026","valor":123456789012.1234565}]',
            [(1, "123456789012.123457", None)],
        ),
        ('[{"data":"01/01/2026","valor":0.00000051}]', [(1, "0.000001", None)]),
        ('[{"data":"01/01/2026","valor":1e3}]', [(1, None, "bad_value")]),
        ('[{"data":"01\\/01\\/2026","valor":"\\u0031"}]', [(1, "1.000000", None)]),
        ('[{"Data":"01/01/2026","valor":"1"}]', [(1, "1.000000", "bad_date")]),
        (
            '["{\\"data\\":\\"01/01/2026\\",\\"valor\\":\\"1\\"}"]',
            [(1, None, "bad_date")],
        ),
        (
            '[{"a":1,"a":2},{"data":"01/01/2026","valor":"1"}]',
            [(1, None, "bad_date"), (2, "1.000000", None)],
        ),
        ('{"data":"01/01/2026","valor":"1"}', [(0, None, "bad_payload")]),
        ('[{"data":"01/01/2026","valor":"1"}] trailing', [(0, None, "bad_payload")]),
        ('[{"data":"01/01/2026","valor":"1"}]}', [(0, None, "bad_payload")]),
        ('[{"data":"01/01/2026","valor":"1"},]', [(0, None, "bad_payload")]),
        ('[{"data":"01/01/2026","valor":NaN}]', [(0, None, "bad_payload")]),
        ('[{"data":"01/01/2026","valor":"1"}],"x":1', [(0, None, "bad_payload")]),
        (
            '[{"data":"01/01/2026","valor":"1"}],"closed":true} <html>',
            [(0, None, "bad_payload")],
        ),
        (
            '[{"data":"01/01/2026","valor":"1"}],["closed"]] <html>',
            [(0, None, "bad_payload")],
        ),
        ('[{"data":"01/01/2026","valor":01}]', [(0, None, "bad_payload")]),
        ('[{"data":"01/01/2026","valor":1.}]', [(0, None, "bad_payload")]),
        ('[{"data":"01/01/2026","valor":"1",12 :3}]', [(0, None, "bad_payload")]),
        (
            '[{"data":"01/01/2026","valor":0.00001},{"a":1,"a":2}]',
            [(1, "0.000010", None), (2, None, "bad_date")],
        ),
        (
            '[{"data":"01/01/2026","valor":12345678.5},{"a":1,"a":2}]',
            [(1, "12345678.500000", None), (2, None, "bad_date")],
        ),
        (
            '[{"data":"01/01/2026","valor":1e2},{"a":1,"a":2}]',
            [(1, None, "bad_value"), (2, None, "bad_date")],
        ),
        (
            '[{"data":"01/01/2026","valor":8.25' + "0" * 40 + "}]",
            [(1, "8.250000", None)],
        ),
        (
            '[{"data":"01/01/2026","valor":-1,"n":1,"n":[2,{"valor":3}]}]',
            [(1, "-1.000000", None)],
        ),
        (
            '[{"data":"01/01/2026","valor":[1]},null]',
            [(1, None, "bad_value"), (2, None, "bad_date")],
        ),
        ("null", [(0, None, "bad_payload")]),
        ("", [(0, None, "bad_payload")]),
        (" [ ] ", []),
    ],
)
def test_json_parsing_is_strict_and_preserves_precision(inputs, payload, expected):
    records_df = parse_and_validate_records(
        inputs(landed_series=[answer("1", payload)]).read(LANDED_SERIES)
    )
    actual_df = records_df.withColumn("value", col("indicator_value").cast("string"))
    assert collect_tuples(actual_df, "record_no", "value", "reason") == expected


def test_usd_fallback_inserts_only_missing_dates(inputs):
    quotes = [
        ("2026-03-16 03:00", 5.1),
        ("2026-03-17 18:00", 5.0),
        ("2026-03-17 03:00", 5.2),
        ("2026-03-19", 5.3),
    ]
    source = inputs(
        raw_indicators=[make_observation("1", "2026-03-16", None)],
        landed_fx=[
            {"bar_time": utc(timestamp), "close_price": price}
            for timestamp, price in quotes
        ],
    )
    warehouse = sandbox(source, RAW_INDICATORS)
    landed_df = source.read(LANDED_FX)
    first, second = (
        load_usd_fallback(warehouse, landed_df, NOW, DEFAULTS.history, "1")
        for _ in range(2)
    )
    columns = (
        "ref_date",
        "indicator_value",
        "indicator_name",
        "unit",
        "frequency",
        "source_name",
    )
    assert collect_tuples(first.rows, *columns) == [
        ("2026-03-17", 5.2, "USD_BRL", "BRL/USD", "daily", "quote_vendor")
    ]
    assert second.count == 0


def test_well_formed_csv_records_round_trip(inputs):
    rng = random.Random(6)
    characters = "a,\"\\ #é'\t"
    records = [
        ["".join(rng.choices(characters, k=rng.randrange(1, 6))) for _ in range(6)]
        for _ in range(400)
    ]

    def to_csv_line(record: list[str]) -> dict:
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        ).writerow(record)
        return line(buffer.getvalue())

    parsed_df = parse_and_validate_lines(
        inputs(listing_lines=list(map(to_csv_line, records))).read(LISTING_LINES)
    ).orderBy("line_id")
    assert [(list(row.listing), row.reason) for row in parsed_df.collect()] == [
        (record, None) for record in records
    ]


@pytest.mark.parametrize(
    ("load", "names"),
    [(add_listings, ["First", "OLD3.SA Co"]), (update_listings, ["Last", "Renamed"])],
)
def test_listing_merge_is_idempotent(inputs, load, names):
    csv_lines = [
        "ticker,name",
        "NEW3.SA,First,,,,",
        "NEW3.SA,Last,,,,",
        "OLD3.SA,Renamed,,,,",
    ]
    csv_lines += [
        'NEW3.SA,"Open,,,,',
        ",x,,,,",
        "\N{BYTE ORDER MARK}ticker,company_name,,,,",
    ]
    source = inputs(
        stock_metadata=[listing("OLD3.SA", "Shops")],
        listing_lines=list(map(line, csv_lines)),
    )
    warehouse = sandbox(source, STOCK_METADATA)
    load(warehouse, source.read(LISTING_LINES))
    rerun = load(warehouse, source.read(LISTING_LINES))

    assert (rerun.inserted.count, rerun.quarantined.count) == (0, 0)
    assert [
        name
        for _, name in collect_tuples(
            warehouse.read(STOCK_METADATA), "ticker", "company_name"
        )
    ] == names
    assert collect_tuples(warehouse.read(REJECTED_LISTINGS), "reason") == [
        ("malformed_line",),
        ("missing_field",),
    ]
