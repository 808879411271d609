WITH counted(model, column_name, test_name, failures) AS (
    SELECT 'raw_stocks', 'bar_id', 'unique', count(*)
    FROM (SELECT 1 FROM raw_stocks GROUP BY bar_id HAVING count(*) > 1)
    UNION ALL SELECT 'raw_stocks', 'ticker,trade_date', 'unique', count(*)
    FROM (SELECT 1 FROM raw_stocks GROUP BY ticker, trade_date HAVING count(*) > 1)
    UNION ALL SELECT 'raw_stocks', 'close_price', 'positive_value', count(*)
    FROM raw_stocks WHERE close_price <= 0
    UNION ALL SELECT 'raw_stocks', 'high_price', 'high_not_below_low', count(*)
    FROM raw_stocks WHERE high_price < low_price
    UNION ALL SELECT 'raw_stocks', 'ticker', 'relationships', count(*)
    FROM raw_stocks ANTI JOIN stock_metadata USING (ticker)
    UNION ALL SELECT 'raw_indicators', 'obs_id', 'unique', count(*)
    FROM (SELECT 1 FROM raw_indicators GROUP BY obs_id HAVING count(*) > 1)
    UNION ALL SELECT 'raw_indicators', 'indicator_code,ref_date', 'unique', count(*)
    FROM (SELECT 1 FROM raw_indicators GROUP BY indicator_code, ref_date HAVING count(*) > 1)
    UNION ALL SELECT 'raw_indicators', 'indicator_code', 'relationships', count(*)
    FROM raw_indicators ANTI JOIN series_catalog USING (indicator_code)
)
SELECT *, if(failures = 0, 'PASS', 'FAIL') AS status FROM counted
