WITH {{listings}}
SELECT * FROM (SELECT * FROM listings UNION ALL BY NAME SELECT * FROM stock_metadata)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY line_id NULLS FIRST) = 1
