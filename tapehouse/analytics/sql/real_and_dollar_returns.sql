WITH {{first_rows}},
ends AS (
    SELECT ticker, date_trunc('month', trade_date)::DATE AS month_start, adj_close,
           adj_close / (SELECT arg_max(indicator_value, d.ref_date) FROM first_indicators d
                        WHERE indicator_code = '1' AND indicator_value > 0 AND d.ref_date <= trade_date) AS dollars
    FROM (SELECT * FROM first_facts WHERE adj_close > 0
          QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker, date_trunc('month', trade_date)))
)
SELECT e.ticker, e.month_start, 100 * (e.adj_close / b.adj_close - 1) AS return_pct,
       100 * (e.dollars / b.dollars - 1) AS usd_return_pct, indicator_value AS inflation_pct,
       CASE WHEN inflation_pct > -100 THEN 100 * ((100 + return_pct) / (100 + inflation_pct) - 1) END AS real_return_pct
FROM ends e
JOIN ends b ON b.ticker = e.ticker AND b.month_start = e.month_start - INTERVAL 1 MONTH
LEFT JOIN first_indicators ON indicator_code = '433' AND ref_date = e.month_start
