WITH summaries AS (
    SELECT 'raw_stocks' AS table_name, ticker AS entity, count(*) AS row_count,
           count(DISTINCT ticker) AS entity_count, min(trade_date) AS earliest_date, max(trade_date) AS latest_date
    FROM raw_stocks GROUP BY ROLLUP (ticker)
    UNION ALL
    SELECT 'raw_indicators', indicator_code, count(*), count(DISTINCT indicator_code), min(ref_date), max(ref_date)
    FROM raw_indicators GROUP BY ROLLUP (indicator_code)
)
SELECT table_name, entity IS NULL AS is_total, coalesce(entity, '*') AS entity,
       row_count, entity_count, earliest_date, latest_date
FROM summaries
