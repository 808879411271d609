WITH {{facts}},
candidates AS (
    SELECT *, unnest(['gainers', 'losers']) AS direction, unnest([-daily_return, daily_return]) AS score
    FROM facts
    WHERE trade_date = (SELECT max(trade_date) FROM facts) AND daily_return IS NOT NULL
)
SELECT direction, row_number() OVER (PARTITION BY direction ORDER BY score, ticker)::INT AS place,
       ticker, company_name, sector, close_price, 100 * daily_return AS daily_return_pct, volume
FROM candidates
QUALIFY place <= 10
