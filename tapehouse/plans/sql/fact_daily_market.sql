WITH {{facts}}
SELECT date_id, stock_id, ticker, trade_date, open_price, high_price, low_price, close_price, volume, adj_close,
       intraday_range, intraday_range_pct, daily_return, weekly_return, monthly_return, yearly_return, ytd_return,
       volatility_7d, volatility_30d, volatility_90d, annualized_volatility, volatility_percentile,
       selic_rate, inflation_rate, usd_brl, cdi, unemployment, real_interest_rate, selic_category
FROM facts
