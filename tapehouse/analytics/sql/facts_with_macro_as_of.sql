WITH {{facts}}
SELECT ticker, trade_date, close_price,
       r.indicator_value AS selic_rate, u.indicator_value AS usd_brl, i.indicator_value AS inflation_rate,
       (trade_date - r.ref_date)::INT AS selic_age_days, (trade_date - u.ref_date)::INT AS usd_age_days,
       (trade_date - i.ref_date)::INT AS inflation_age_days
FROM facts
ASOF LEFT JOIN (SELECT * FROM observations WHERE indicator_code = '432') r ON trade_date >= r.ref_date
ASOF LEFT JOIN (SELECT * FROM observations WHERE indicator_code = '1') u ON trade_date >= u.ref_date
ASOF LEFT JOIN (SELECT * FROM observations WHERE indicator_code = '433') i ON trade_date >= i.ref_date
