-- uses: request_scores, distinct_requests
SELECT to_timestamp(floor(epoch(r.requested_at) / 3600) * 3600) AS hour_start, coalesce(risk_level, 'Invalid') AS outcome,
    count(*) AS request_count, avg(p) AS mean_probability
FROM distinct_requests r LEFT JOIN (FROM request_scores WHERE NOT completed) USING (request_id)
GROUP BY ALL
