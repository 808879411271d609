WITH {{facts}},
periods(period_label, years) AS (VALUES ('3Y', 3), ('5Y', 5), ('10Y', 10), ('MAX', 50)),
days AS (
    SELECT DISTINCT trade_date, unnest(['selic_rate', 'usd_brl', 'inflation_rate']) AS indicator,
           unnest([selic_rate, usd_brl, inflation_rate]) AS value
    FROM facts
)
SELECT period_label, indicator, arg_max_null(value, trade_date)::DECIMAL(18, 6) AS current_value,
       avg(value) AS avg_value, max(value) AS high_value, min(value) AS low_value
FROM days JOIN periods ON trade_date >= DATE '2026-03-18' - to_years(years)
GROUP BY ALL
