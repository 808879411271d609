WITH {{facts}}
SELECT ticker, company_name, sector, subsector, market_cap_category FROM stocks ORDER BY ticker
