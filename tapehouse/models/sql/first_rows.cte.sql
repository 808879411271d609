-- The raw tables with only the first stored row of each key, and the facts that follow from them.
first_stocks AS (
    SELECT * FROM raw_stocks QUALIFY bar_id = min(bar_id) OVER (PARTITION BY ticker, trade_date)
),
first_indicators AS (
    SELECT * FROM raw_indicators QUALIFY obs_id = min(obs_id) OVER (PARTITION BY indicator_code, ref_date)
),
first_facts AS (
    WITH raw_stocks AS (SELECT * FROM first_stocks), raw_indicators AS (SELECT * FROM first_indicators),
    {{facts}}
    SELECT * FROM facts
)
