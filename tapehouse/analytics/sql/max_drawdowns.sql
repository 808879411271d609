WITH {{facts}},
falls AS (
    SELECT *, 100 * (ticks / max(ticks) OVER (PARTITION BY ticker ORDER BY trade_date) - 1) AS fall FROM facts
),
worst AS (
    SELECT ticker, sector, min(fall) AS max_drawdown_pct,
           first(trade_date ORDER BY fall, trade_date) AS max_drawdown_date, avg(fall) AS avg_drawdown_pct
    FROM falls GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY max_drawdown_pct, ticker) AS place FROM worst
