WITH {{facts}},
repeated AS (
    SELECT *, unnest(['daily', 'weekly', 'monthly', 'yearly']) AS frequency,
           unnest(['day', 'week', 'month', 'year']) AS unit
    FROM facts WHERE trade_date >= '2016-03-18'
)
SELECT frequency, date_trunc(unit, trade_date)::DATE AS period_start, sector,
       100 * avg(daily_return) AS avg_daily_return_pct, 100 * avg(volatility_30d) AS avg_volatility_pct,
       sum(volume)::BIGINT AS total_volume, count(DISTINCT ticker) AS stock_count
FROM repeated
GROUP BY ALL
