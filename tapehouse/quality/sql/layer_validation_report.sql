WITH {{facts}},
counted AS (
    SELECT 'raw_stocks' AS table_name, count(*) AS total_rows, count(DISTINCT ticker) AS entities,
           min(trade_date) AS earliest_date, max(trade_date) AS latest_date,
           count(*) - count(close_price) AS null_values, count(*) FILTER (close_price <= 0) AS invalid_prices,
           count(*) FILTER (high_price < low_price) AS invalid_ranges, NULL AS extreme_returns
    FROM raw_stocks
    UNION ALL
    SELECT 'raw_indicators', count(*), count(DISTINCT indicator_code), min(ref_date), max(ref_date),
           count(*) - count(indicator_value), NULL, NULL, NULL
    FROM raw_indicators
    UNION ALL
    SELECT 'fact_daily_market', count(*), count(DISTINCT ticker), min(trade_date), max(trade_date),
           count(*) - count(close_price), count(*) FILTER (close_price <= 0), NULL,
           count(*) FILTER (close_price > 2 * previous_close)
    FROM facts
)
SELECT *, if(null_values > 0 OR invalid_prices > 0 OR invalid_ranges > 0, 'FAIL', 'PASS') AS status FROM counted
