WITH {{facts}},
{{period_returns}}
SELECT * FROM period_returns
