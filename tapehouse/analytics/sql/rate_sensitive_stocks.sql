WITH {{facts}}
SELECT ticker, sector, count(daily_return + selic_rate) AS pair_count, avg(daily_return) AS avg_return,
       CASE WHEN least(regr_sxx(daily_return, selic_rate), regr_syy(daily_return, selic_rate)) > 1e-22
            THEN corr(daily_return, selic_rate) END AS selic_correlation
FROM facts
GROUP BY ticker, sector
HAVING selic_correlation > 0.1
