-- The central bank's answers split into elements; `records` are the valid ones.
responses AS (
    SELECT DISTINCT response_id, indicator_code, payload, timezone('UTC', fetched_at) AS fetched_at,
           CASE WHEN http_status IS DISTINCT FROM 200 THEN 'bad_status'
                WHEN json_type(try_cast(payload AS JSON)) IS DISTINCT FROM 'ARRAY' THEN 'bad_payload' END AS fault
    FROM landed_series
),
elements AS (
    SELECT response_id, indicator_code, fetched_at,
           generate_subscripts(items, 1)::INT AS record_no, unnest(items) AS element
    FROM (SELECT *, json_extract(try_cast(payload AS JSON), '$[*]') AS items FROM responses WHERE fault IS NULL)
),
parsed_elements AS (
    SELECT response_id, indicator_code, fetched_at, record_no,
           CASE WHEN regexp_full_match(day, '\d\d/\d\d/\d{4}') AND day NOT LIKE '%0000'
                THEN try_strptime(day, '%d/%m/%Y')::DATE END AS ref_date,
           CASE WHEN regexp_full_match(amount, '-?\d+(\.\d+)?')
                THEN try_cast(amount AS DECIMAL(18, 6)) END AS indicator_value
    FROM (SELECT *, element ->> 'data' AS day, trim(element ->> 'valor', ' ') AS amount FROM elements)
),
records AS (SELECT * FROM parsed_elements WHERE ref_date IS NOT NULL AND indicator_value IS NOT NULL)
