WITH checks(check_name, observed, minimum) AS (
    SELECT 'stock_rows', count(*), 50000::BIGINT FROM raw_stocks
    UNION ALL SELECT 'indicator_rows', count(*), 20000 FROM raw_indicators
    UNION ALL SELECT 'tickers', count(DISTINCT ticker), 15 FROM raw_stocks
    UNION ALL SELECT 'indicators', count(DISTINCT indicator_code), 5 FROM raw_indicators
)
SELECT *, observed >= minimum AS passed, bool_and(observed >= minimum) OVER () AS gate_passed FROM checks
