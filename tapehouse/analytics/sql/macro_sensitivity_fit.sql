-- Each slope is that of the return on the part of its factor which the other factor doesn't explain.
WITH {{facts}},
moves AS (
    SELECT ref_date AS trade_date, indicator_value / lag(indicator_value) OVER (ORDER BY ref_date) - 1 AS usd
    FROM raw_indicators WHERE indicator_code = '1' AND indicator_value > 0
),
samples AS (
    SELECT ticker, daily_return AS y, avg(daily_return) OVER (PARTITION BY trade_date) AS market, usd
    FROM facts JOIN moves USING (trade_date)
    WHERE y IS NOT NULL AND usd IS NOT NULL
),
residuals AS (
    SELECT *, market - usd * regr_slope(market, usd) OVER (PARTITION BY ticker) AS own_market,
           usd - market * regr_slope(usd, market) OVER (PARTITION BY ticker) AS own_usd
    FROM samples
    QUALIFY least(var_pop(market) OVER (PARTITION BY ticker), var_pop(usd) OVER (PARTITION BY ticker)) > 1e-24
),
slopes AS (
    SELECT ticker, regr_slope(y, own_market) AS beta_market, regr_slope(y, own_usd) AS beta_usd
    FROM residuals GROUP BY ticker HAVING var_pop(own_usd) > 1e-12 * var_pop(usd)
)
SELECT ticker, count(*) AS observations, avg(y - beta_market * market - beta_usd * usd) AS alpha,
       beta_market, beta_usd,
       CASE WHEN min(y) < max(y)
            THEN 1 - var_pop(y - beta_market * market - beta_usd * usd) / var_pop(y) END AS r_squared
FROM samples LEFT JOIN slopes USING (ticker)
GROUP BY ticker, beta_market, beta_usd
HAVING count(*) >= 60
