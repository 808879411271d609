WITH {{records}},
starts AS (
    SELECT indicator_code, first_date,
           unnest(generate_series(first_date, DATE '2026-03-18', INTERVAL 1826 DAY))::DATE AS window_start
    FROM series_catalog
),
windows AS (
    SELECT indicator_code, ((window_start - first_date) // 1826 + 1)::INT AS window_no,
           window_start, least(window_start + 1825, DATE '2026-03-18') AS window_end
    FROM starts
),
found AS (
    SELECT DISTINCT indicator_code AS code, ref_date, obs_id IS NULL AS is_new
    FROM records LEFT JOIN raw_indicators USING (indicator_code, ref_date)
)
SELECT indicator_code, window_no, window_start, window_end,
       count(ref_date) AS dates_found, count(*) FILTER (is_new) AS rows_inserted,
       if(count(ref_date) > 0, 'loaded', 'empty') AS status
FROM windows
LEFT JOIN found ON code = indicator_code AND ref_date BETWEEN window_start AND window_end
GROUP BY ALL
