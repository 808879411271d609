WITH {{first_rows}},
chosen AS (SELECT * FROM first_facts WHERE trade_date BETWEEN '2021-01-15' AND '2025-11-14'),
{{rolling_correlations}}
SELECT ticker, trade_date, company_name, sector, close_price, 100 * chosen.daily_return AS daily_return_pct,
       100 * volatility_30d AS volatility_pct,
       row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) <= 60 AS is_recent,
       100 * (ticks / first(ticks) OVER history - 1) AS cumulative_return_pct,
       100 * ticks / first(ticks) OVER history AS normalized_price,
       100 * (ticks / max(ticks) OVER history - 1) AS drawdown_pct,
       corr_selic, corr_usd,
       100 * avg(chosen.daily_return) OVER (PARTITION BY trade_date) AS market_return_pct,
       100 * avg(chosen.daily_return) OVER (PARTITION BY sector, last_day(trade_date)) AS sector_month_mean_pct
FROM chosen JOIN rolling_correlations USING (ticker, trade_date)
WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
