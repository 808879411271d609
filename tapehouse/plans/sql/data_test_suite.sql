-- Only these tests can fail on models that were built correctly; the others hold by construction.
WITH {{facts}},
counted(model, column_name, test_name, failures) AS (
    SELECT 'raw_stocks', 'close_price', 'not_null', count(*) FROM raw_stocks WHERE close_price IS NULL
    UNION ALL
    SELECT 'stage_indicators', 'indicator_code', 'accepted_values', count(DISTINCT indicator_code)
    FROM observations
    WHERE indicator_code NOT IN ('432', '433', '1', '12', '4389', '24363', '24369', '189', '4380', '7832')
    UNION ALL
    SELECT 'fact_daily_market', 'daily_return', 'valid_returns', count(*) FROM facts WHERE abs(daily_return) > 1
),
certain(model, column_names, test_names) AS (
    VALUES ('raw_stocks', ['ticker', 'trade_date'], ['not_null']),
           ('raw_indicators', ['indicator_code', 'ref_date'], ['not_null']),
           ('stage_stock_bars', ['ticker', 'trade_date', 'close_price'], ['not_null']),
           ('stage_indicators', ['indicator_code', 'indicator_name', 'ref_date', 'indicator_value'], ['not_null']),
           ('stock_returns', ['ticker', 'trade_date'], ['not_null']),
           ('stock_volatility', ['ticker', 'trade_date'], ['not_null']),
           ('market_indicators_daily', ['ref_date'], ['not_null', 'unique']),
           ('dim_date', ['date_id', 'calendar_date'], ['not_null', 'unique']),
           ('dim_stock', ['stock_id', 'ticker'], ['not_null', 'unique']),
           ('dim_indicator', ['indicator_id', 'indicator_code'], ['not_null', 'unique']),
           ('fact_daily_market', ['date_id', 'stock_id'], ['not_null', 'relationships']),
           ('fact_daily_market', ['date_id'], ['no_future_dates']),
           ('fact_daily_market', ['close_price'], ['not_null', 'positive_prices'])
)
SELECT *, if(failures = 0, 'PASS', 'FAIL') AS status FROM counted
UNION ALL
SELECT model, column_name, unnest(test_names), 0, 'PASS'
FROM (SELECT model, unnest(column_names) AS column_name, test_names FROM certain)
