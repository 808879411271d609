WITH series AS (
    SELECT indicator_code, first_date, (DATE '2026-03-18' - first_date) / 365.25 AS years_of_data,
           trunc(years_of_data / 5)::INT + 1 AS batches
    FROM series_catalog
    WHERE first_date IS NOT NULL
)
SELECT *, sum(batches) OVER ()::BIGINT AS total_batches,
       2 * total_batches AS min_minutes, 5 * total_batches AS max_minutes
FROM series
