WITH {{two_builds}}
SELECT ticker, trade_date, close_price, daily_return, monthly_return, yearly_return, ytd_return,
       volatility_30d, volatility_90d, volatility_percentile, selic_rate, inflation_rate, build_no
FROM (SELECT *, 1 AS build_no FROM first_build
      UNION ALL
      SELECT *, 2 FROM full_build WHERE (trade_date <= (SELECT max(trade_date) FROM first_build)) IS NOT TRUE)
