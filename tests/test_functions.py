import math
import random
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, unix_seconds

from tapehouse.functions.dates import utc_date, truncate_to_utc_hour
from tapehouse.functions.prices import (
    ticks_to_price,
    quote_to_ticks,
    rounded_percent_change,
    simple_return,
)
from tapehouse.functions.rates import RATE_CATEGORIES, classify_rate
from tapehouse.functions.statistics import correlation
from tapehouse.functions.text import (
    normalize_ticker,
    parse_day_month_year,
    parse_plain_decimal,
    placeholder_company_name,
)
from tapehouse.settings import BUSINESS_DATE_ENV_VAR, DEFAULTS, Settings
from tests.rows import utc


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to typed values or tuples and maps each input to its result."""

    def evaluate(column_func, data_type, values):
        rows = [value if isinstance(value, tuple) else (value,) for value in values]
        df = spark.createDataFrame(
            rows, ", ".join(f"c{i} {data_type}" for i in range(len(rows[0])))
        )
        results = df.select(column_func(*map(col, df.columns))).collect()
        return {value: result[0] for value, result in zip(values, results, strict=True)}

    return evaluate


def test_normalize_ticker_trims_uppercases_and_adds_suffix(apply):
    expected = {
        "ABCD4": "ABCD4.SA",
        "  abcd4.sa  ": "ABCD4.SA",
        "\N{IDEOGRAPHIC SPACE}\tçá3\N{NO-BREAK SPACE}\n": "ÇÁ3.SA",
        "AB CD": "AB CD.SA",
        " \t": None,
        None: None,
    }
    assert apply(normalize_ticker, "string", expected) == expected


def test_placeholder_company_name_removes_suffix_and_every_digit_4(apply):
    assert apply(placeholder_company_name, "string", ["A4B34.SA"]) == {
        "A4B34.SA": "AB3 S.A."
    }


def test_parse_day_month_year_requires_valid_date_in_exact_format(apply):
    expected = {
        "15/01/2024": date(2024, 1, 15),
        "29/02/2024": date(2024, 2, 29),
    } | dict.fromkeys(
        [
            "29/02/2023",
            "1/1/2024",
            "2024-01-15",
            "15/01/2024\n",
            " 15/01/2024",
            "01/01/0000",
            "",
            None,
        ]
    )
    assert apply(parse_day_month_year, "string", expected) == expected


def test_parse_plain_decimal_rejects_other_formats_and_overflow(apply):
    expected = {
        " -8.25 ": Decimal("-8.25"),
        "0.0000005": Decimal("0.000001"),
        "1." + "0" * 60: Decimal(1),
    }
    expected |= dict.fromkeys(
        ["1e3", "+1", ".5", "5.", "1,5", "\t1", "NaN", "", "1000000000000", "9" * 60]
    )
    assert apply(parse_plain_decimal, "string", expected) == expected


def test_quotes_round_half_to_even_on_decimal_representation(apply):
    rng = random.Random(1)
    ties = [
        float(f"{rng.randrange(10**7)}.{rng.randrange(10**4):04d}5") for _ in range(300)
    ]
    noisy = [float(np.float32(rng.uniform(-50, 50))) for _ in range(300)]
    quotes = [
        *ties,
        *noisy,
        *(math.nextafter(tie, toward) for tie in ties for toward in (0, math.inf)),
        99_999_999.9999,
    ]
    expected = {
        quote: Decimal(repr(quote)).quantize(Decimal("0.0001"), ROUND_HALF_EVEN)
        for quote in quotes
    }
    expected |= dict.fromkeys(
        [math.nan, math.inf, -math.inf, 99_999_999.99995, -1e300, None]
    )
    assert (
        apply(lambda quote: ticks_to_price(quote_to_ticks(quote)), "double", expected)
        == expected
    )


def test_percent_change_rounds_half_away_from_zero(apply):
    expected = {
        (Decimal("200.01"), Decimal(200)): Decimal("0.01"),
        (Decimal("199.99"), Decimal(200)): Decimal("-0.01"),
        (Decimal(1_000_000), Decimal("0.0001")): Decimal("999999999900.00"),
        (Decimal(1), Decimal(0)): None,
    }
    assert apply(rounded_percent_change, "decimal(12,4)", expected) == expected


def test_equal_ratios_give_identical_returns(apply):
    pairs = [
        (Decimal("1.1"), Decimal(1)),
        (Decimal("1.21"), Decimal("1.1")),
        (Decimal("0.0077"), Decimal("0.007")),
    ]
    assert set(apply(simple_return, "decimal(12,4)", pairs).values()) == {0.1}


def test_classify_rate_uses_inclusive_lower_bounds(apply):
    expected = {
        4.99: "Very Low",
        5.0: "Low",
        8.0: "Moderate",
        11.0: "High",
        14.0: "Very High",
        None: None,
    }
    assert (
        apply(lambda rate: classify_rate(rate, RATE_CATEGORIES), "double", expected)
        == expected
    )


def test_timestamps_truncate_to_utc_date_and_hour(apply):
    expected = {
        utc("2026-03-17 23:59:59.999999"): date(2026, 3, 17),
        utc("1969-12-31 23:59:59.5"): date(1969, 12, 31),
    }
    assert apply(utc_date, "timestamp", expected) == expected
    hours = apply(
        lambda ts: unix_seconds(truncate_to_utc_hour(ts)),
        "timestamp",
        [utc("1970-01-01 01:59")],
    )
    assert list(hours.values()) == [3600]


def test_correlation_uses_complete_pairs_and_is_null_for_constants(spark):
    rows = [("line", x, -2 * x) for x in (1.0, 2.0, 5.0)] + [
        ("line", 99.0, None),
        ("line", None, 99.0),
    ]
    rows += [("constant", 0.1, float(y)) for y in range(50)] + [
        ("constant", 7.0, None),
        ("single", 1.0, 1.0),
    ]
    df = spark.createDataFrame(rows, "name string, x double, y double").repartition(7)
    actual = dict(df.groupBy("name").agg(correlation(col("x"), col("y"))).collect())
    assert actual == {"line": pytest.approx(-1), "constant": None, "single": None}


@pytest.mark.parametrize(
    ("since", "start"),
    [
        ("30D", "2024-01-30"),
        ("1M", "2024-01-29"),
        ("1Y", "2023-02-28"),
        ("MAX", "1974-02-28"),
        ("?", "2023-02-28"),
    ],
)
def test_period_start_is_relative_to_business_date(since, start):
    assert Settings(as_of=date(2024, 2, 29)).start_of(since).isoformat() == start


def test_run_time_sets_business_date_in_utc():
    run_time = datetime(2026, 5, 1, 22, 30, tzinfo=timezone(timedelta(hours=-3)))
    assert (DEFAULTS.at(run_time).as_of, DEFAULTS.at(run_time).run_time) == (
        date(2026, 5, 2),
        run_time,
    )
    with pytest.raises(ValueError, match="time zone"):
        DEFAULTS.at(datetime(2026, 5, 1))


def test_business_date_defaults_to_today_unless_overridden(monkeypatch):
    monkeypatch.setenv(BUSINESS_DATE_ENV_VAR, "2031-05-06")
    assert (DEFAULTS.as_of, Settings(as_of=date(2020, 1, 2)).as_of) == (
        date(2031, 5, 6),
        date(2020, 1, 2),
    )
    monkeypatch.delenv(BUSINESS_DATE_ENV_VAR)
    assert datetime.now(UTC).date() <= DEFAULTS.as_of <= datetime.now(UTC).date()
