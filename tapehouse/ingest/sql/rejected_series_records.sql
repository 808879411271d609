WITH {{records}}
SELECT response_id, 0 AS record_no, indicator_code, fault AS reason FROM responses WHERE fault IS NOT NULL
UNION ALL
SELECT response_id, record_no, indicator_code, if(ref_date IS NULL, 'bad_date', 'bad_value')
FROM parsed_elements
WHERE ref_date IS NULL OR indicator_value IS NULL
