WITH {{facts}},
{{months}},
cells AS (
    SELECT ticker, year(month_start)::INT AS year, lower(strftime(month_start, '%b_pct')) AS name, rounded_pct
    FROM months
)
PIVOT cells
ON name IN ('jan_pct', 'feb_pct', 'mar_pct', 'apr_pct', 'may_pct', 'jun_pct',
            'jul_pct', 'aug_pct', 'sep_pct', 'oct_pct', 'nov_pct', 'dec_pct')
USING max(rounded_pct) GROUP BY ticker, year
