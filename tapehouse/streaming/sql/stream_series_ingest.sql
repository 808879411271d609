WITH {{records}}
SELECT indicator_code, ref_date, indicator_value, response_id
FROM records
QUALIFY row_number() OVER (PARTITION BY indicator_code, ref_date ORDER BY response_id, record_no) = 1
