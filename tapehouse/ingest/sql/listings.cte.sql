-- The valid delivered lines, split into their fields.
split_lines AS (
    SELECT line_id, ',' || line_text AS line, regexp_extract_all(line, ',("(?:[^"]|"")*"|[^",][^,]*|)', 1) AS raw,
           [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN raw] AS fields
    FROM listing_lines
),
listings AS (
    SELECT fields[1] AS ticker, fields[2] AS company_name, fields[3] AS sector, fields[4] AS subsector,
           fields[5] AS market_cap_category, fields[6] AS listing_segment, line_id
    FROM split_lines
    WHERE len(raw) = 6 AND line = ',' || array_to_string(raw, ',')
      AND ticker <> 'ticker' AND length(ticker) <= 10 AND company_name IS NOT NULL
)
