WITH {{facts}},
first_seen AS (
    SELECT ticker, min(trade_date) AS first_traded_date,
           min(CASE WHEN loaded_at >= '2026-01-01 00:00:00+00' THEN 3
                    WHEN loaded_at >= '2025-01-01 00:00:00+00' THEN 2 ELSE 1 END) AS first_build
    FROM bars JOIN raw_stocks USING (ticker, trade_date)
    GROUP BY ticker
)
SELECT ticker, row_number() OVER (ORDER BY first_build, ticker) AS stock_id, first_build, first_traded_date
FROM first_seen
