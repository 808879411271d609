WITH {{facts}},
slow AS (
    SELECT indicator_code, unnest(generate_series(min(ref_date), DATE '2026-03-18', INTERVAL 1 DAY))::DATE AS day
    FROM observations
    GROUP BY indicator_code
    HAVING arg_max_null(frequency, ref_date) IN ('monthly', 'quarterly')
)
SELECT s.indicator_code, day AS trade_date, indicator_value AS daily_value, ref_date AS observed_date
FROM slow s
ASOF JOIN observations o ON o.indicator_code = s.indicator_code AND day >= ref_date
WHERE day IN (SELECT trade_date FROM trading_days)
