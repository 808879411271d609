WITH {{facts}},
stretches AS (
    SELECT ticker, trade_date - 30 AS start_date, trade_date AS end_date,
           lag(close_price, 30) OVER history AS start_price, close_price AS end_price,
           lag(ticks, 30) OVER history AS opening,
           (round(10000 * (ticks - opening) / opening) / 100)::DECIMAL(18, 2) AS return_pct
    FROM facts
    WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
),
candidates AS (
    SELECT *, unnest(['best', 'worst']) AS side, unnest([-return_pct, return_pct]) AS score
    FROM stretches WHERE opening IS NOT NULL
)
SELECT ticker, side, row_number() OVER (PARTITION BY ticker, side ORDER BY score, end_date)::INT AS place,
       start_date, end_date, start_price, end_price, return_pct
FROM candidates
QUALIFY place <= 5
