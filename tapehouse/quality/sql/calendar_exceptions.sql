WITH {{facts}},
days AS (SELECT unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE AS day FROM bars),
counted AS (SELECT day, count(ticker) AS bar_count FROM days LEFT JOIN bars ON trade_date = day GROUP BY day)
SELECT day AS trade_date, dayname(day) AS day_name, holiday_name, bar_count,
       if(bar_count > 0, 'traded_while_closed', 'silent_while_open') AS finding
FROM counted LEFT JOIN market_holidays ON month_day = strftime(day, '%m-%d')
WHERE (bar_count > 0) <> (day IN (SELECT trade_date FROM trading_days))
