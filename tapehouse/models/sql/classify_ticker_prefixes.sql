WITH {{facts}}
SELECT ticker, rule_rank, coalesce(r.sector, 'Other') AS sector, coalesce(r.subsector, 'Other') AS subsector
FROM stocks
LEFT JOIN sector_rules r ON starts_with(ticker, ticker_prefix)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY rule_rank) = 1
