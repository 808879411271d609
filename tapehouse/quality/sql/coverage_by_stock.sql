WITH {{facts}}
SELECT ticker, count(*) AS raw_rows, min(trade_date) AS raw_first_date, max(trade_date) AS raw_last_date,
       count(b.ticker) AS bar_count, count(f.ticker) AS fact_count,
       min(f.trade_date) AS first_date, max(f.trade_date) AS last_date,
       (last_date - first_date) / 365.25 AS years_of_data
FROM raw_stocks
LEFT JOIN bars b USING (ticker, trade_date)
LEFT JOIN facts f USING (ticker, trade_date)
GROUP BY ticker
