WITH {{facts}},
chosen AS (SELECT * FROM facts WHERE trade_date >= '2021-03-18'),
{{rolling_correlations}}
SELECT ticker, avg(corr_selic) AS avg_corr_selic, stddev_samp(corr_selic) AS std_corr_selic,
       avg(corr_usd) AS avg_corr_usd, stddev_samp(corr_usd) AS std_corr_usd
FROM rolling_correlations
GROUP BY ticker
