-- Each ticker's last fact on or before each horizon, and the returns of those that traded on the latest day.
targets AS (
    SELECT ticker, horizon_years,
           ((SELECT max(trade_date) FROM facts) - to_years(horizon_years))::DATE AS target_date
    FROM (SELECT DISTINCT ticker, unnest([0, 1, 3, 5, 10]) AS horizon_years FROM facts)
),
probes AS (
    SELECT t.*, trade_date AS found_date, close_price, ticks
    FROM targets t ASOF LEFT JOIN facts f ON f.ticker = t.ticker AND target_date >= trade_date
),
horizon_returns AS (
    SELECT ticker, past.horizon_years, latest.close_price AS current_price,
           (round(10000 * (latest.ticks - past.ticks) / past.ticks) / 100)::DECIMAL(18, 2) AS return_pct
    FROM probes past JOIN probes latest USING (ticker)
    WHERE past.horizon_years > 0 AND latest.horizon_years = 0 AND latest.found_date = latest.target_date
)
