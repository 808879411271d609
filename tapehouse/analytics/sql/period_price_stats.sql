WITH {{facts}},
periods(period_label, months) AS (
    VALUES ('1M', 1), ('3M', 3), ('6M', 6), ('1Y', 12), ('2Y', 24), ('3Y', 36), ('5Y', 60), ('10Y', 120),
           ('MAX', 600)
)
SELECT ticker, period_label, (DATE '2026-03-18' - to_months(months))::DATE AS start_date,
       first(close_price ORDER BY trade_date) AS first_close, last(close_price ORDER BY trade_date) AS last_close,
       max(close_price) AS high_close, min(close_price) AS low_close,
       100 * (last_close - first_close) / first_close AS period_return_pct, avg(volume) AS avg_volume
FROM facts JOIN periods ON trade_date >= DATE '2026-03-18' - to_months(months)
GROUP BY ticker, period_label, months
