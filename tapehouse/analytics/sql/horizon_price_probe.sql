WITH {{facts}},
{{horizons}}
SELECT * EXCLUDE (ticks), (target_date - found_date)::INT AS days_short FROM probes
