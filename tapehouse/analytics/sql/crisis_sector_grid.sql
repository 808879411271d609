WITH {{facts}},
{{period_returns}},
grid AS (
    SELECT DISTINCT sector, unnest((SELECT list(DISTINCT period_name) FROM period_returns)) AS period_name
    FROM period_returns
)
SELECT sector, period_name, count(ticker) AS stock_count, avg(period_return_pct) AS avg_return_pct
FROM grid LEFT JOIN period_returns USING (sector, period_name)
GROUP BY ALL
