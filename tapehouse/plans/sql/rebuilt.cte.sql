-- The facts after `offered_bars` and `offered_records` were loaded into the raw tables.
enlarged_stocks AS (
    SELECT * FROM (SELECT * FROM raw_stocks UNION ALL BY NAME SELECT * FROM offered_bars)
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at NULLS FIRST, delivery_id) = 1
),
enlarged_indicators AS (
    SELECT * FROM (SELECT * FROM raw_indicators UNION ALL BY NAME SELECT * FROM offered_records)
    QUALIFY row_number() OVER (
        PARTITION BY indicator_code, ref_date ORDER BY fetched_at NULLS FIRST, response_id, record_no) = 1
),
rebuilt AS (
    WITH raw_stocks AS (SELECT * FROM enlarged_stocks), raw_indicators AS (SELECT * FROM enlarged_indicators),
    {{facts}}
    SELECT * FROM facts
)
