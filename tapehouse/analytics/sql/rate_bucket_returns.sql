WITH {{facts}},
bands AS (
    SELECT bucket_no, low + 0.2 * span * (bucket_no - 1) AS lower_rate, low + 0.2 * span * bucket_no AS upper_rate
    FROM (SELECT min(selic_rate) AS low, max(selic_rate) - low AS span, unnest([1, 2, 3, 4, 5]) AS bucket_no
          FROM facts)
    WHERE low IS NOT NULL
),
placed AS (
    SELECT ticker, trade_date, daily_return, min(bucket_no) AS bucket_no
    FROM facts JOIN bands ON selic_rate <= upper_rate GROUP BY ALL
)
SELECT bucket_no, lower_rate::DOUBLE AS lower_rate, upper_rate::DOUBLE AS upper_rate,
       count(ticker) AS fact_count, avg(daily_return) AS avg_daily_return
FROM bands LEFT JOIN placed USING (bucket_no)
GROUP BY ALL
