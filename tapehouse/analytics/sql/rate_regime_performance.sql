WITH {{facts}},
{{regimes}}
SELECT * FROM regimes
