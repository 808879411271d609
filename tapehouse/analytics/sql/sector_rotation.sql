WITH {{facts}},
{{months}},
ranked AS (
    SELECT month_start, sector, avg(exact_pct) AS return_pct, count(*) AS stock_count,
           row_number() OVER (PARTITION BY month_start ORDER BY avg(exact_pct) DESC, sector)::INT AS place
    FROM months GROUP BY month_start, sector
)
SELECT r.*, p.place AS previous_place, p.place - r.place AS places_gained
FROM ranked r LEFT JOIN ranked p ON p.sector = r.sector AND p.month_start + INTERVAL 1 MONTH = r.month_start
