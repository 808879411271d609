WITH {{deliveries}},
{{records}},
offered_bars AS (
    SELECT * FROM deliveries
    WHERE fetched_at::DATE = '2026-03-18' AND trade_date BETWEEN '2026-03-13' AND '2026-03-18'
),
offered_records AS (
    SELECT * FROM records WHERE fetched_at::DATE = '2026-03-18' AND ref_date BETWEEN '2026-03-13' AND '2026-03-18'
),
{{rebuilt}},
starting_facts AS (
    WITH {{facts}}
    SELECT trade_date FROM facts
),
seen_by_gate AS (
    SELECT close_price FROM enlarged_stocks
    WHERE bar_id IS NULL OR (loaded_at > '2026-03-17 10:00:00+00' AND loaded_at <= '2026-03-18 10:00:00+00')
)
SELECT ticker, trade_date, close_price, volume,
       daily_return, weekly_return, monthly_return, yearly_return, ytd_return,
       volatility_30d, volatility_90d, volatility_percentile, selic_rate, inflation_rate, usd_brl, selic_category
FROM rebuilt
WHERE (trade_date <= (SELECT max(trade_date) FROM starting_facts)) IS NOT TRUE
  AND (SELECT count(*) > 0 AND count(*) FILTER (close_price <= 0) = 0 FROM seen_by_gate)
