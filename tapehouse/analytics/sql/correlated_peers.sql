WITH {{facts}},
{{peer_pairs}}
SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer_ticker)::INT AS place,
       peer_ticker, shared_days, correlation
FROM peer_pairs
QUALIFY place <= 3
