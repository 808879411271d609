WITH {{facts}}
SELECT ticker, trade_date, close_price, r.daily_return, volatility_30d
FROM returns r LEFT JOIN volatility USING (ticker, trade_date)
