-- uses: typed_updates
-- The records that features are made from: 'stored' customers, the same as known from the 'form', and each 'update'.
WITH stored AS (
    SELECT * FROM customers JOIN accounts USING (customer_id) JOIN services USING (customer_id)
)
SELECT 'stored' AS origin, customer_id AS record_id, * FROM stored
UNION ALL BY NAME
SELECT 'form' AS origin, customer_id AS record_id, * EXCLUDE (gender, phone_service, multiple_lines,
    online_security, online_backup, device_protection, streaming_tv, streaming_movies)
FROM stored
UNION ALL BY NAME
SELECT 'update' AS origin, update_id::VARCHAR AS record_id, * EXCLUDE (update_id, exported_at, churn) FROM typed_updates
