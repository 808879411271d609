WITH {{first_rows}},
edges AS (
    SELECT day::DATE AS calendar_date, strftime(day, '%m-%d') AS month_day,
           month_day IN ('01-01', '04-01', '07-01', '10-01') AS is_quarter_start,
           month_day IN ('03-31', '06-30', '09-30', '12-31') AS is_quarter_end
    FROM generate_series(DATE '2015-01-01', DATE '2026-03-18', INTERVAL 1 DAY) days(day)
    WHERE is_quarter_start OR is_quarter_end
)
SELECT ticker, calendar_date, is_quarter_start, is_quarter_end,
       month_day = '01-01' AS is_year_start, month_day = '12-31' AS is_year_end,
       max(trade_date) AS price_date, arg_max(close_price, trade_date) AS close_price,
       min(calendar_date - trade_date)::INT AS age_days
FROM edges JOIN first_facts ON trade_date <= calendar_date
GROUP BY ALL
