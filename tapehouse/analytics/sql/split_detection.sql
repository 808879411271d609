-- Gaps are compared as logarithms, rounded so that exact ties stay ties.
WITH {{first_rows}},
ratios AS (
    WITH raw_stocks AS (SELECT * FROM first_stocks), {{facts}}
    SELECT ticker, trade_date, close_price, adj_close, ln(adj_close / close_price) AS level,
           lag(level) OVER history AS earlier, lead(level) OVER history AS later
    FROM bars WHERE adj_close > 0
    WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
),
judged AS (
    SELECT *, earlier + later IS NOT NULL AND round(least(abs(level - earlier), abs(level - later))
              - greatest(abs(earlier - later), ln(1.01)), 13) > 0 AS is_bad
    FROM ratios
)
SELECT b.ticker, b.trade_date,
       CASE WHEN b.is_bad THEN 'bad_tick' WHEN b.later IS NULL THEN 'unconfirmed'
            WHEN round(abs(b.level - base.level) - ln(1.2), 13) >= 0
                THEN if(b.level > base.level, 'split', 'reverse_split')
            ELSE if(b.level > base.level, 'dividend', 'unexplained') END AS event_kind,
       base.trade_date AS base_date, b.close_price, b.adj_close, exp(b.level - base.level) AS jump
FROM judged b
ASOF JOIN (SELECT * FROM judged WHERE NOT is_bad) base ON b.ticker = base.ticker AND b.trade_date > base.trade_date
WHERE b.is_bad OR round(abs(b.level - base.level) - ln(1.01), 13) > 0
