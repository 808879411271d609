-- The models from the staged rows up to the facts, for the default settings.
-- `ticks` is the close in whole ten-thousandths, which keeps ratios of prices exact.
bars AS (
    SELECT ticker, trade_date,
           CASE WHEN open_price > 0 THEN open_price END AS open_price,
           CASE WHEN high_price > 0 THEN high_price END AS high_price,
           CASE WHEN low_price > 0 THEN low_price END AS low_price,
           close_price,
           CASE WHEN volume < 0 THEN 0 ELSE volume END AS volume,
           adj_close,
           (close_price * 10000)::BIGINT AS ticks
    FROM raw_stocks r
    WHERE trade_date BETWEEN '2015-01-01' AND '2026-03-18'
      AND close_price > 0 AND close_price <= 1000000
      AND (r.high_price < r.low_price) IS NOT TRUE
),
staged AS (
    SELECT *,
           (close_price > 1.5 * open_price OR close_price < 0.5 * open_price) IS TRUE AS is_suspicious,
           high_price - low_price AS intraday_range,
           100 * (high_price - low_price) / low_price AS intraday_range_pct
    FROM bars
),
returns AS (
    SELECT *,
           lag(close_price) OVER history AS previous_close,
           ticks / lag(ticks, 1) OVER history - 1 AS daily_return,
           ticks / lag(ticks, 5) OVER history - 1 AS weekly_return,
           ticks / lag(ticks, 21) OVER history - 1 AS monthly_return,
           ticks / lag(ticks, 252) OVER history - 1 AS yearly_return,
           ticks / arg_min(ticks, trade_date) OVER (PARTITION BY ticker, year(trade_date)) - 1 AS ytd_return
    FROM staged
    WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
),
rolling AS (
    SELECT ticker, trade_date, daily_return,
           list_stddev_samp(list(daily_return) OVER (history ROWS 6 PRECEDING)) AS volatility_7d,
           list_stddev_samp(list(daily_return) OVER (history ROWS 29 PRECEDING)) AS volatility_30d,
           list_stddev_samp(list(daily_return) OVER (history ROWS 89 PRECEDING)) AS volatility_90d,
           volatility_30d * sqrt(252) AS annualized_volatility,
           avg(daily_return) OVER (history ROWS 6 PRECEDING) AS avg_return_7d,
           avg(daily_return) OVER (history ROWS 29 PRECEDING) AS avg_return_30d
    FROM returns
    WHERE daily_return IS NOT NULL
    WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
),
volatility AS (
    SELECT *,
           percent_rank() OVER (PARTITION BY trade_date ORDER BY round(volatility_30d, 13) NULLS FIRST)
               AS volatility_percentile
    FROM rolling
),
observations AS (
    SELECT indicator_code, ref_date,
           coalesce(MAP {'432': 'SELIC', '433': 'IPCA', '1': 'USD_BRL', '4389': 'CDI', '24363': 'Unemployment',
                         '189': 'IGP_M', '4380': 'SELIC_Target'}[indicator_code],
                    indicator_name, 'Unknown') AS indicator_name,
           indicator_value, unit, frequency
    FROM raw_indicators
    WHERE ref_date BETWEEN '2015-01-01' AND '2026-03-18' AND indicator_value IS NOT NULL
),
published AS (
    PIVOT observations ON indicator_code IN ('432', '433', '1', '4389', '24363', '189', '4380')
    USING max(indicator_value) GROUP BY ref_date
),
indicators AS (
    SELECT ref_date, "432" AS selic_rate, arg_max("433", ref_date) OVER by_date AS ipca, "1" AS usd_brl,
           "4389" AS cdi, arg_max("24363", ref_date) OVER by_date AS unemployment,
           arg_max("189", ref_date) OVER by_date AS igp_m, "4380" AS selic_target,
           selic_rate - ipca AS real_interest_rate,
           selic_rate - cdi AS selic_cdi_spread,
           "1" - lag("1") OVER by_date AS usd_brl_change,
           CASE WHEN selic_rate < 5 THEN 'Very Low' WHEN selic_rate < 8 THEN 'Low'
                WHEN selic_rate < 11 THEN 'Moderate' WHEN selic_rate < 14 THEN 'High'
                ELSE 'Very High' END AS selic_category
    FROM published
    WINDOW by_date AS (ORDER BY ref_date)
),
stocks AS (
    SELECT row_number() OVER (ORDER BY ticker) AS stock_id, ticker,
           coalesce(company_name, replace(replace(ticker, '.SA', ''), '4', '') || ' S.A.') AS company_name,
           coalesce(sector, 'Other') AS sector,
           coalesce(subsector, 'Other') AS subsector,
           coalesce(market_cap_category, 'Mid Cap') AS market_cap_category,
           coalesce(listing_segment, 'Novo Mercado') AS listing_segment,
           first_traded_date, last_traded_date, true AS is_active
    FROM (SELECT ticker, min(trade_date) AS first_traded_date, max(trade_date) AS last_traded_date
          FROM bars GROUP BY ticker)
    LEFT JOIN stock_metadata USING (ticker)
),
trading_days AS (
    SELECT day::DATE AS trade_date
    FROM generate_series(DATE '2015-01-01', DATE '2026-03-18', INTERVAL 1 DAY) days(day)
    WHERE isodow(day) <= 5 AND strftime(day, '%m-%d') NOT IN (SELECT month_day FROM market_holidays)
),
facts AS (
    SELECT *, strftime(trade_date, '%Y%m%d')::INT AS date_id, ipca AS inflation_rate
    FROM returns
    JOIN trading_days USING (trade_date)
    JOIN stocks USING (ticker)
    LEFT JOIN (SELECT * EXCLUDE (daily_return) FROM volatility) USING (ticker, trade_date)
    LEFT JOIN indicators ON ref_date = trade_date
)
