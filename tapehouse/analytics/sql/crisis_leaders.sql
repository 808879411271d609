WITH {{facts}},
{{period_returns}},
candidates AS (
    SELECT *, unnest(['best', 'worst']) AS side, unnest([-period_return_pct, period_return_pct]) AS score
    FROM period_returns
)
SELECT period_name, side, row_number() OVER (list ORDER BY score, ticker)::INT AS place,
       ticker, period_return_pct,
       avg(period_return_pct) OVER list AS avg_return_pct, avg(max_drawdown_pct) OVER list AS avg_drawdown_pct
FROM candidates
WINDOW list AS (PARTITION BY period_name, side)
QUALIFY place <= 5
