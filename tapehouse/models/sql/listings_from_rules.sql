WITH {{facts}}
SELECT ticker, replace(replace(ticker, '.SA', ''), '4', '') || ' S.A.' AS company_name,
       coalesce(r.sector, 'Other') AS sector, coalesce(r.subsector, 'Other') AS subsector,
       CASE WHEN ticker IN (SELECT ticker FROM stock_metadata WHERE market_cap_category = 'Large Cap')
            THEN 'Large Cap' ELSE 'Mid Cap' END AS market_cap_category,
       'Novo Mercado' AS listing_segment
FROM (SELECT ticker FROM stocks)
LEFT JOIN sector_rules r ON starts_with(ticker, ticker_prefix)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY rule_rank) = 1
