WITH {{facts}},
chosen AS (SELECT * FROM facts WHERE trade_date >= '2021-03-18'),
{{rolling_correlations}}
SELECT * FROM rolling_correlations
