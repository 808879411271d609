WITH {{facts}},
candidates AS (
    SELECT ticker, sector, market_cap_category, close_price, 100 * daily_return AS daily_return_pct,
           100 * monthly_return AS monthly_return_pct, 100 * volatility_30d AS volatility_pct, volume
    FROM facts
    WHERE trade_date = (SELECT max(trade_date) FROM facts)
)
SELECT 'default' AS screen, * FROM candidates
UNION ALL
SELECT 'custom', * FROM candidates
WHERE sector IN ('Lending', 'Fuels', 'Shops') AND market_cap_category IN ('Large Cap', 'Mid Cap')
  AND round(monthly_return_pct, 11) >= -5 AND volatility_pct <= 5
