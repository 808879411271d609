WITH {{deliveries}},
{{records}},
offered_bars AS (SELECT * FROM deliveries WHERE trade_date BETWEEN '2015-01-01' AND '2026-03-18'),
offered_records AS (SELECT * FROM records WHERE ref_date BETWEEN '2015-01-01' AND '2026-03-18'),
{{rebuilt}}
SELECT ticker, trade_date, stock_id, sector, close_price, volume,
       daily_return, monthly_return, yearly_return, ytd_return, volatility_30d,
       selic_rate, inflation_rate, usd_brl, selic_category
FROM rebuilt
WHERE (SELECT count(*) >= 1000 AND count(DISTINCT ticker) >= 3 FROM enlarged_stocks)
  AND (SELECT count(*) >= 1000 AND count(DISTINCT indicator_code) >= 5 FROM enlarged_indicators)
