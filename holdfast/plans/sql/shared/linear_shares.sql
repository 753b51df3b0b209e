-- uses: scaled_inputs
SELECT record_id AS customer_id, feature, feature_no, coefficient * mean AS base_share,
    CASE WHEN abs(coefficient * (scaled - mean)) < 1e-12 THEN 0 ELSE coefficient * (scaled - mean) END AS contribution
FROM (SELECT *, favg(scaled) OVER (PARTITION BY feature_no) AS mean FROM scaled_inputs WHERE origin = 'stored')
