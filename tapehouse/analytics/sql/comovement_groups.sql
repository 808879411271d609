WITH RECURSIVE {{facts}},
{{peer_pairs}},
links AS MATERIALIZED (SELECT ticker, peer_ticker FROM peer_pairs WHERE correlation >= 0.8),
reachable(ticker, member) AS (
    SELECT DISTINCT ticker, ticker FROM facts WHERE trade_date >= '2025-03-18'
    UNION
    SELECT r.ticker, peer_ticker FROM reachable r JOIN links l ON l.ticker = member
)
SELECT ticker, min(member) AS group_ticker, count(*) AS group_size FROM reachable GROUP BY ticker
