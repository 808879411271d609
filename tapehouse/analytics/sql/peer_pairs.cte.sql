-- The correlation of every two peers, worked out pair by pair.
peer_returns AS (
    SELECT ticker, m.subsector, trade_date, daily_return
    FROM facts JOIN stock_metadata m USING (ticker)
    WHERE trade_date >= '2025-03-18' AND daily_return IS NOT NULL
),
peer_pairs AS (
    SELECT a.ticker, b.ticker AS peer_ticker, count(*) AS shared_days,
           round(corr(a.daily_return, b.daily_return), 12) AS correlation
    FROM peer_returns a JOIN peer_returns b USING (subsector, trade_date)
    WHERE a.ticker <> b.ticker
    GROUP BY a.ticker, b.ticker
    HAVING count(*) >= 60 AND min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
)
