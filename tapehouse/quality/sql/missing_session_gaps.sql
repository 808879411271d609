WITH {{facts}},
steps AS (
    SELECT ticker, trade_date, lag(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS previous_date
    FROM facts
)
SELECT ticker, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days
FROM steps
JOIN (SELECT DISTINCT trade_date AS day FROM facts) ON day > previous_date AND day < trade_date
GROUP BY ticker, trade_date
