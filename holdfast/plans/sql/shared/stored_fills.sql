-- uses: distinct_requests, request_fields, stored_ids
-- The fields that a request lacks and its customer's record can supply.
SELECT request_id, name, content
FROM (FROM distinct_requests JOIN stored_ids USING (customer_id))
UNPIVOT (content FOR name IN (gender, phone_service, multiple_lines, online_security, online_backup, device_protection,
    streaming_tv, streaming_movies))
ANTI JOIN request_fields USING (request_id, name)
