WITH {{facts}}
SELECT ticker, trade_date, year(trade_date)::INT AS year, month(trade_date)::INT AS month,
       100 * volatility_30d AS volatility_30d_pct, volatility_30d_pct * sqrt(252) AS annualized_volatility_pct,
       close_price, volume
FROM facts
WHERE trade_date >= '2016-03-18'
