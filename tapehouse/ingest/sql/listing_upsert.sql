WITH {{listings}},
merged AS (
    SELECT * EXCLUDE (line_id) FROM (SELECT * FROM listings UNION ALL BY NAME SELECT * FROM stock_metadata)
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY line_id DESC NULLS LAST) = 1
),
changed AS (SELECT * FROM merged EXCEPT SELECT * FROM stock_metadata)
SELECT *,
       CASE WHEN ticker NOT IN (SELECT ticker FROM stock_metadata) THEN 'inserted'
            WHEN ticker IN (SELECT ticker FROM changed) THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM merged
