WITH {{first_rows}},
own AS (
    SELECT sector, trade_date, adj_close / lag(adj_close) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS gain
    FROM first_facts WHERE adj_close > 0
),
days AS (
    SELECT false AS is_market, sector, trade_date, count(gain) AS return_count, coalesce(avg(gain), 0) AS index_return
    FROM own GROUP BY ALL
    UNION ALL
    SELECT true, '*', trade_date, count(gain), coalesce(avg(gain), 0) FROM own GROUP BY ALL
)
SELECT *, 100 * product(1 + index_return) OVER (PARTITION BY is_market, sector ORDER BY trade_date) AS index_level
FROM days
