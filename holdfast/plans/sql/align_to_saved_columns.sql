-- uses: scaled_inputs
SELECT record_id AS customer_id, list(value ORDER BY feature_no) AS features
FROM scaled_inputs WHERE origin = 'stored' GROUP BY record_id
