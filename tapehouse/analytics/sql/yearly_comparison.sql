WITH {{facts}},
years AS (
    SELECT ticker, year(trade_date)::INT AS year, sector,
           arg_min(ticks, trade_date) AS opening, arg_max(ticks, trade_date) AS closing,
           avg(volatility_30d) AS mean_volatility, sum(volume)::BIGINT AS total_volume
    FROM facts GROUP BY ALL
)
SELECT ticker, year, sector,
       (round(10000 * (closing - opening) / opening) / 100)::DECIMAL(18, 2) AS yearly_return_pct,
       (100 * mean_volatility)::DECIMAL(18, 2) AS avg_volatility_pct, total_volume
FROM years
