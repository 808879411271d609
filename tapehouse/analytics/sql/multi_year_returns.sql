WITH {{facts}},
{{horizons}}
SELECT ticker, sector, current_price,
       max(return_pct) FILTER (horizon_years = 1) AS return_1y,
       max(return_pct) FILTER (horizon_years = 3) AS return_3y,
       max(return_pct) FILTER (horizon_years = 5) AS return_5y,
       max(return_pct) FILTER (horizon_years = 10) AS return_10y
FROM horizon_returns JOIN stocks USING (ticker)
GROUP BY ALL
