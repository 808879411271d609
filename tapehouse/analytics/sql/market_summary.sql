WITH {{facts}}
SELECT max(trade_date) AS latest_date, count(*) AS total_stocks,
       coalesce(100 * avg(daily_return), 0) AS avg_daily_return_pct,
       coalesce(100 * avg(volatility_30d), 0) AS avg_volatility_pct,
       coalesce(sum(volume), 0)::BIGINT AS total_volume,
       coalesce(max(selic_rate), 0)::DOUBLE AS selic_rate, coalesce(max(usd_brl), 0)::DOUBLE AS usd_brl
FROM facts
WHERE trade_date = (SELECT max(trade_date) FROM facts)
