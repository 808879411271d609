"""A small synthetic market dataset with ties, constant series, gaps, duplicates and deliberately corrupted input."""

import math
import random
from datetime import date, timedelta

from tests.rows import (
    answer,
    bar,
    day,
    make_landed_bar,
    line,
    listing,
    make_observation,
    series,
    utc,
    weekdays,
)

TRADING_DAYS = [
    trade_date
    for trade_date in weekdays("2024-12-02", 400)
    if trade_date <= date(2026, 3, 16)
]
NAN, INF = math.nan, math.inf


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "raw_stocks": _make_raw_bars(rng),
        "raw_indicators": _make_raw_observations(rng),
        "landed_bars": _make_landed_bars(rng),
        "landed_series": _make_landed_series(),
        "landed_fx": _make_landed_fx(),
        "listing_lines": _make_listing_lines(),
        **_make_config_tables(),
    }


def _build_price_series(
    daily_returns: list[float], start_price: float = 20.0
) -> list[float]:
    closes = [start_price]
    for daily_return in daily_returns[1:]:
        closes.append(round(closes[-1] * (1 + daily_return), 2))
    return closes


def _make_dirty_bar(rng: random.Random, ticker: str, trade_date: date) -> dict:
    close = round(rng.uniform(5, 9), 4)
    loaded_at = (
        "2026-02-01"
        if ticker == "LATE3.SA"
        else rng.choice([None, trade_date, "2025-06-01 10:00", "2026-01-01"])
    )
    overrides = {
        name: rng.choice([None, 0, -1, close / 1.5, close * 2, close])
        for name in ("open_price", "adj_close")
    }
    overrides |= {
        "high_price": rng.choice([None, -1, 10, 10, 10]),
        "low_price": rng.choice([None, -2, 4, 4]),
    }
    return bar(
        ticker,
        trade_date,
        rng.choice([close] * 20 + [None, 0, -3, 1e6, 1e6 + 0.01]),
        loaded_at,
        **overrides,
    )


def _make_raw_bars(rng: random.Random) -> list[dict]:
    first_factor, second_factor = (
        [rng.gauss(0, 0.02) for _ in TRADING_DAYS] for _ in range(2)
    )
    closes_by_ticker = {
        # Adjacent CHN tickers are highly correlated, but the first and last are not.
        f"CHN{step}.SA": _build_price_series(
            [
                math.cos(step / 2) * x + math.sin(step / 2) * y
                for x, y in zip(first_factor, second_factor, strict=True)
            ]
        )
        for step in range(4)
    }
    closes_by_ticker["TWIN4.SA"] = closes_by_ticker["TWIN44.SA"] = _build_price_series(
        [rng.gauss(0, 0.03) for _ in TRADING_DAYS]
    )
    closes_by_ticker["FLAT3.SA"] = closes_by_ticker["ÉTAL3.SA"] = [10.0] * len(
        TRADING_DAYS
    )
    closes_by_ticker["SEESAW.SA"] = [
        (8.0, 4.0, 8.0, 8.0004)[day_index % 4] for day_index in range(len(TRADING_DAYS))
    ]
    closes_by_ticker["DOWN5.SA"] = [20.0] * (len(TRADING_DAYS) - 1) + [19.0]
    rows = [
        bar(
            ticker,
            trade_date,
            close,
            loaded=f"{trade_date + timedelta(days=1)} 09:30",
            volume=rng.choice([None, -5, 0, 3 << 31]),
        )
        for ticker, closes in closes_by_ticker.items()
        for trade_date, close in zip(TRADING_DAYS, closes, strict=True)
    ]
    for ticker in ("thin3.sa", "LATE3.SA", "ROUGH3.SA"):
        trade_dates = (
            date(2014, 10, 1) + timedelta(days=offset)
            for offset in sorted(rng.sample(range(4200), 260))
        )
        rows += [_make_dirty_bar(rng, ticker, trade_date) for trade_date in trade_dates]
    rows += [
        bar("ONCE3.SA", "2026-03-16", 3),
        bar("SUNDAY.SA", "2026-03-15", 3),
        bar("VOID3.SA", "2026-03-16", None),
        bar("AHEAD3.SA", "2031-01-02", 3),
        *(
            bar("GROW3.SA", trade_date, close)
            for trade_date, close in zip(
                TRADING_DAYS[-5:], [1, 1.1, 1.21, 1.331, 1.4641], strict=True
            )
        ),
    ]
    for row, load_order in zip(
        rows, rng.sample(range(len(rows)), len(rows)), strict=True
    ):
        row["bar_id"] = load_order
    return rows


def _make_raw_observations(rng: random.Random) -> list[dict]:
    # Boundary values for the rate categories, the regimes and the five equal-width buckets from 4 to 14.
    rates = [4, 4.99, 5, 6, 7, 8, 11, 12, 14]
    rows = []
    for day_index, obs_date in enumerate(TRADING_DAYS):
        loaded_at = rng.choice(
            [None, f"{obs_date} 10:00", f"{obs_date} 10:00:00.000001", "2026-02-01"]
        )
        if rng.random() < 0.9:
            rows.append(
                make_observation(
                    "432",
                    obs_date,
                    rates[min(day_index // 25, len(rates) - 1)],
                    loaded_at,
                )
            )
        if rng.random() < 0.8:
            rows.append(
                make_observation(
                    "1",
                    obs_date,
                    rng.choice([None, 0] + [rng.uniform(5, 6)] * 20),
                    loaded_at,
                )
            )
        if rng.random() < 0.3:
            rows.append(
                make_observation(
                    rng.choice(["4389", "4380", "777"]),
                    obs_date,
                    rng.uniform(-1, 14),
                    loaded_at,
                )
            )
    for month in range(2, 13):
        obs_date = date(2025, month, 1)
        rows += [
            make_observation(
                "433",
                obs_date,
                rng.choice([None, -0.1, 0.4, 0.41]),
                frequency="monthly",
                unit=str(month % 2),
            ),
            make_observation(
                "12",
                obs_date,
                month,
                frequency="quarterly" if month == 12 else None,
                indicator_name=str(month),
            ),
            make_observation(
                "4", obs_date, month, frequency="monthly" if month < 12 else None
            ),
        ]
    return [
        *rows,
        make_observation("189", "2014-12-01", 1),
        make_observation("24363", "2026-04-01", 1),
    ]


def _make_landed_bars(rng: random.Random) -> list[dict]:
    symbols = [
        "CHN0.SA",
        "chn0",
        "\N{NO-BREAK SPACE}chn1.sa\t",
        " NEW3\n",
        "étal3",
        "VOID3",
    ]
    symbols += ["ABCDEFG", "ABCDEFGH", " ", None]
    prices = [
        None,
        NAN,
        INF,
        -INF,
        0.0,
        -1.0,
        2e-5,
        3.5e11,
        12.03125,
        12.09375,
        34.2599983215332,
        60.0,
    ]
    dates = [
        None,
        "2014-06-02",
        "2025-03-01",
        "2026-03-12",
        "2026-03-13",
        "2026-03-16",
        "2026-03-17",
        "2026-03-19",
    ]
    fetch_times = [
        "2026-03-17 23:59:59",
        "2026-03-18 00:00",
        "2026-03-18 09:00",
        "2026-03-19 00:00",
    ]
    rows = [
        make_landed_bar(
            rng.choice(symbols),
            rng.choice(dates),
            rng.choice(prices + prices[-4:] * 4),
            rng.choice(fetch_times),
            volume=rng.choice([None, -1, 100]),
            **{
                name: rng.choice(prices)
                for name in ("open_price", "high_price", "low_price", "adj_close")
            },
        )
        for _ in range(900)
    ]
    refetched_rows = [
        make_landed_bar(
            "TWIN4", "2026-03-17", rng.choice([20.0, 90.0]), rng.choice(fetch_times)
        )
        for _ in range(400)
    ]
    return rows + refetched_rows + rng.choices(rows + refetched_rows, k=200)


def _make_landed_series() -> list[dict]:
    mixed_payload = """[
        {"data": "17/03/2026", "valor": " 14.25 ", "nota": "x"}, {"data": "17/03/2026", "valor": "1"},
        {"data": "16/03/2026", "valor": 14.5}, {"data": "29/02/2024", "valor": "-0.0000005"},
        {"data": "29/02/2025", "valor": "1"}, {"data": "1/3/2026", "valor": "1"}, {"data": 5, "valor": "1"},
        {"data": "02/03/2026", "valor": "1,5"}, {"data": "03/03/2026", "valor": "1e3"}, {"data": "04/03/2026"},
        {"data": "05/03/2026", "valor": "999999999999.9999995"}, {"data": "06/03/2026", "valor": true},
        {"valor": "1"}, null, 7, "text", ["17/03/2026", "1"]
    ]"""
    invalid_payloads = (
        None,
        "",
        "{}",
        "null",
        "<html>",
        '[{"data": "1',
        "[] []",
        "[]]",
        "[{'a': 1}]",
    )
    rows = [
        answer("432", mixed_payload),
        answer("432", {"2026-03-17": 9, "2026-03-14": 9}, fetched="2026-03-17 09:00"),
        answer(
            "1",
            {
                "2026-03-17": 5.5,
                "2026-03-19": 5.6,
                "2016-03-17": 3,
                "2016-03-18": 3.1,
                "2021-03-18": 4,
            },
        ),
        answer(
            "433",
            {
                "2026-03-01": 0.3,
                "1999-12-01": 0.6,
                "2005-01-01": 0.5,
                "2025-05-01": 0.2,
            },
        ),
        answer("555", {"2026-03-18": 1}),
        answer("12", "[]"),
        answer("12", {"2026-03-17": 1}, status=503),
        answer("12", None, status=None),
        *(answer("4", payload) for payload in invalid_payloads),
    ]
    return rows + rows[:3] + rows[-2:]


def _make_landed_fx() -> list[dict]:
    quotes = [
        *((f"{trade_date} 03:00", 5.25) for trade_date in TRADING_DAYS[:60]),
        *(("2020-01-02 03:00", price) for price in (4.2, 4.1, 4.1, 0.0, NAN, None)),
        ("2020-01-02 18:00", 4.0),
        ("2020-01-03 23:59", 4.0078125),
        ("2020-01-06 03:00", 1e13),
        ("2020-01-07 03:00", 4e-7),
        ("2026-03-19 03:00", 5.0),
        (None, 5.0),
    ]
    return [
        {"bar_time": utc(timestamp), "close_price": price}
        for timestamp, price in quotes
    ]


def _make_listing_lines() -> list[dict]:
    csv_lines = [
        "ticker,company_name,sector,subsector,market_cap_category,listing_segment",
        'NEW3.SA,"Nova, ""Boa"" & Cia",Shops,,Small Cap,',
        "NEW3.SA,Renamed,Shops,Shops: Local,Small Cap,Entry",
        "CHN0.SA,CHN0.SA Co,Lending,Chain,,",
        'CHN1.SA, Padded ,"",Chain,,',
        'OPEN3.SA,"Unclosed,,,,',
        "FEW3.SA,Few,Shops",
        "MANY3.SA,Many,a,b,c,d,",
        "NONAME.SA,,a,b,c,d",
        ",No ticker,a,b,c,d",
        "ELEVENCHARS,Long,a,b,c,d",
        '"ticker",quoted header,a,b,c,d',
        "",
        None,
    ]
    return [line(text) for text in csv_lines]


def _make_config_tables() -> dict[str, list[dict]]:
    rules = [
        ("CHN1", "Never first"),
        ("T_", "No wildcard"),
        ("TWIN4", "Twins"),
        ("TWIN4", "Repeat"),
        ("É", "Accents"),
    ]
    periods = [
        ("Ancient", "2001-01-01", "2002-01-01"),
        ("Everything", "1900-01-01", "2999-12-31"),
        ("New Year", "2025-12-20", "2026-01-10"),
        ("One day", "2026-03-16", "2026-03-16"),
        ("Reversed", "2025-06-01", "2024-06-01"),
        ("Thin years", "2016-01-01", "2017-12-31"),
    ]
    return {
        "stock_metadata": [
            *(listing(f"CHN{step}.SA", "Lending", "Chain") for step in range(4)),
            *(
                listing(ticker, "Fuels", "Chain")
                for ticker in ("TWIN4.SA", "TWIN44.SA", "DOWN5.SA")
            ),
            listing("FLAT3.SA", "Still", "Chain", market_cap_category="Small Cap"),
            listing("SEESAW.SA"),
            listing("GROW3.SA", "Young"),
            listing("NEVER3.SA", "Shops", "Shops: Local"),
        ],
        "series_catalog": [
            series(
                "432",
                "2021-03-18",
                description="Policy rate",
                unit="% a year",
                frequency="daily",
            ),
            series("1", "2016-03-18"),
            series("433", "2000-01-01"),
            series("12", "2040-01-01"),
            series("4"),
        ],
        "sector_rules": [
            {
                "rule_rank": rank,
                "ticker_prefix": prefix,
                "sector": label,
                "subsector": f"{label}: all",
            }
            for rank, (prefix, label) in enumerate([("C", "Shortest"), *rules])
        ],
        "market_periods": [
            {"period_name": name, "start_date": day(start), "end_date": day(end)}
            for name, start, end in periods
        ],
        "market_holidays": [
            {"month_day": month_day, "holiday_name": f"Feast of {month_day}"}
            for month_day in ("01-01", "02-29", "12-25", "3-16", "99-99")
        ],
    }
