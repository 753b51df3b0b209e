-- uses: request_inputs
SELECT request_id, list(value ORDER BY feature_no) AS features FROM request_inputs WHERE NOT completed GROUP BY request_id
