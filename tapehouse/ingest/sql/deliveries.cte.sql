-- Landed bars, normalised, with the reason to reject them; `deliveries` are the accepted ones.
rounded_bars AS (
    SELECT delivery_id, symbol, volume,
           timezone('UTC', fetched_at) AS fetched_at,
           upper(regexp_replace(symbol, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g')) AS bare,
           CASE WHEN bare LIKE '%.SA' THEN bare WHEN bare <> '' THEN bare || '.SA' END AS ticker,
           timezone('UTC', bar_time)::DATE AS trade_date,
           try_cast(round_even(COLUMNS('_price|adj_close') * 10000, 0) / 10000 AS DECIMAL(12, 4))
    FROM landed_bars
),
inspected_bars AS (
    SELECT *,
           CASE WHEN ticker IS NULL OR length(ticker) > 10 THEN 'bad_symbol'
                WHEN trade_date IS NULL THEN 'no_date'
                WHEN close_price IS NULL OR close_price <= 0 THEN 'bad_close'
                WHEN high_price < low_price THEN 'high_below_low' END AS reason
    FROM rounded_bars
),
deliveries AS (SELECT * FROM inspected_bars WHERE reason IS NULL)
