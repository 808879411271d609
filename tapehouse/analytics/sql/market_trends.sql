WITH {{facts}}
SELECT trade_date, count(*) AS stocks_traded, avg(close_price) AS avg_price, sum(volume)::BIGINT AS total_volume,
       100 * avg(daily_return) AS avg_daily_return_pct, 100 * avg(volatility_30d) AS avg_volatility_pct,
       selic_rate, usd_brl, inflation_rate
FROM facts
WHERE trade_date >= '2016-03-18'
GROUP BY ALL
