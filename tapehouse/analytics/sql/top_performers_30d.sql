WITH {{facts}},
sums AS (
    SELECT ticker, coalesce(sum(daily_return), 0) AS return_sum, count(*) AS fact_count
    FROM facts WHERE trade_date >= '2026-02-16' GROUP BY ticker
)
SELECT row_number() OVER (ORDER BY round(return_sum, 12) DESC, ticker)::INT AS place, * FROM sums
QUALIFY place <= 10
