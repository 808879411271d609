WITH {{facts}},
{{horizons}},
candidates AS (
    SELECT *, unnest(['top', 'bottom']) AS side, unnest([-return_pct, return_pct]) AS score
    FROM horizon_returns WHERE return_pct IS NOT NULL
)
SELECT horizon_years, side,
       row_number() OVER (PARTITION BY horizon_years, side ORDER BY score, ticker)::INT AS place,
       ticker, return_pct
FROM candidates
QUALIFY place <= 10
