SELECT DISTINCT request_id, requested_at, customer_id,
    CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
FROM score_requests
