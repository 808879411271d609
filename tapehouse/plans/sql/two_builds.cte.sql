-- The facts as they were known at New Year, and as they are now.
early_stocks AS (
    SELECT * FROM raw_stocks
    WHERE trade_date < '2026-01-01' AND (loaded_at >= '2026-01-01 00:00:00+00') IS NOT TRUE
),
early_indicators AS (
    SELECT * FROM raw_indicators
    WHERE ref_date < '2026-01-01' AND (loaded_at >= '2026-01-01 00:00:00+00') IS NOT TRUE
),
first_build AS (
    WITH raw_stocks AS (SELECT * FROM early_stocks), raw_indicators AS (SELECT * FROM early_indicators),
    {{facts}}
    SELECT * FROM facts
),
full_build AS (
    WITH {{facts}}
    SELECT * FROM facts
)
