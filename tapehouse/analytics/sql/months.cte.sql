-- Each ticker's return within each calendar month, unrounded and rounded.
months AS (
    SELECT ticker, sector, date_trunc('month', trade_date)::DATE AS month_start,
           arg_min(ticks, trade_date) AS opening, arg_max(ticks, trade_date) AS closing,
           100 * (closing - opening) / opening AS exact_pct,
           (round(10000 * (closing - opening) / opening) / 100)::DECIMAL(18, 2) AS rounded_pct
    FROM facts GROUP BY ticker, sector, month_start
)
