WITH {{records}}
SELECT indicator_code, ref_date, indicator_value, indicator_name,
       coalesce(unit, '') AS unit, coalesce(frequency, 'unknown') AS frequency, response_id
FROM records
ANTI JOIN raw_indicators USING (indicator_code, ref_date)
LEFT JOIN series_catalog USING (indicator_code)
QUALIFY row_number() OVER (PARTITION BY indicator_code, ref_date ORDER BY fetched_at, response_id, record_no) = 1
