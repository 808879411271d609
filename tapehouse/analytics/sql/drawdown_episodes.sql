WITH {{facts}},
highs AS (
    SELECT ticker, trade_date AS peak_date, close_price AS peak_price FROM facts
    QUALIFY close_price = max(close_price) OVER (PARTITION BY ticker ORDER BY trade_date)
),
peaks AS (SELECT *, lead(peak_date) OVER (PARTITION BY ticker ORDER BY peak_date) AS recovery_date FROM highs)
SELECT f.ticker, peak_date, peak_price, first(trade_date ORDER BY close_price, trade_date) AS trough_date,
       min(close_price) AS trough_price, 100 * (trough_price / peak_price - 1) AS depth_pct,
       count(*) AS facts_under, recovery_date
FROM facts f ASOF JOIN peaks p ON p.ticker = f.ticker AND trade_date >= peak_date
WHERE trade_date <> peak_date
GROUP BY f.ticker, peak_date, peak_price, recovery_date
