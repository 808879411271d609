WITH {{deliveries}},
{{records}},
configured(entity_kind, entity) AS (
    SELECT 'stock', ticker FROM stock_metadata UNION ALL SELECT 'series', indicator_code FROM series_catalog
),
usable(entity_kind, entity, day, fetched_at) AS (
    SELECT 'stock', ticker, trade_date, fetched_at FROM deliveries
    UNION ALL SELECT 'series', indicator_code, ref_date, fetched_at FROM records
)
SELECT entity_kind, entity, max(day) FILTER (day <= '2026-03-18') AS last_landed_date
FROM configured LEFT JOIN usable USING (entity_kind, entity)
GROUP BY ALL
HAVING count(*) FILTER (fetched_at::DATE = '2026-03-18' AND day BETWEEN '2026-03-13' AND '2026-03-18') = 0
