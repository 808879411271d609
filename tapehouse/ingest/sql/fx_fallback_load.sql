WITH quotes AS (
    SELECT timezone('UTC', bar_time)::DATE AS ref_date, try_cast(close_price AS DECIMAL(18, 6)) AS rate, bar_time
    FROM landed_fx
),
candidates AS (
    SELECT ref_date, rate AS indicator_value, true AS is_fallback, bar_time FROM quotes WHERE rate > 0
    UNION ALL
    SELECT ref_date, indicator_value, false, NULL FROM raw_indicators WHERE indicator_code = '1'
)
SELECT ref_date, indicator_value, is_fallback
FROM candidates
WHERE ref_date BETWEEN '2015-01-01' AND '2026-03-18'
QUALIFY row_number() OVER (PARTITION BY ref_date ORDER BY is_fallback, bar_time, indicator_value) = 1
