WITH {{facts}},
{{regimes}}
SELECT selic_regime,
       first(sector ORDER BY annualized_return_pct DESC, sector) AS best_sector,
       max(annualized_return_pct) AS best_return_pct,
       first(sector ORDER BY annualized_return_pct, sector) AS worst_sector,
       min(annualized_return_pct) AS worst_return_pct
FROM regimes
WHERE annualized_return_pct IS NOT NULL
GROUP BY selic_regime
