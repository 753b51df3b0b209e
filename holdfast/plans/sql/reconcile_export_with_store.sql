-- uses: load_customer_store, stored_ids, customer_analysis_table
WITH compared AS (
    SELECT customer_id, s.customer_id IS NULL AS added, l.customer_id IS NULL AS dropped, list_filter([
        CASE WHEN s.gender IS DISTINCT FROM l.gender THEN 'gender' END,
        CASE WHEN s.senior_citizen IS DISTINCT FROM l.senior_citizen THEN 'senior_citizen' END,
        CASE WHEN s.partner IS DISTINCT FROM l.partner THEN 'partner' END,
        CASE WHEN s.dependents IS DISTINCT FROM l.dependents THEN 'dependents' END,
        CASE WHEN s.tenure IS DISTINCT FROM l.tenure THEN 'tenure' END,
        CASE WHEN s.contract IS DISTINCT FROM l.contract THEN 'contract' END,
        CASE WHEN s.paperless_billing IS DISTINCT FROM l.paperless_billing THEN 'paperless_billing' END,
        CASE WHEN s.payment_method IS DISTINCT FROM l.payment_method THEN 'payment_method' END,
        CASE WHEN s.monthly_charges IS DISTINCT FROM l.monthly_charges THEN 'monthly_charges' END,
        CASE WHEN s.total_charges IS DISTINCT FROM l.total_charges THEN 'total_charges' END,
        CASE WHEN s.phone_service IS DISTINCT FROM l.phone_service THEN 'phone_service' END,
        CASE WHEN s.multiple_lines IS DISTINCT FROM l.multiple_lines THEN 'multiple_lines' END,
        CASE WHEN s.internet_service IS DISTINCT FROM l.internet_service THEN 'internet_service' END,
        CASE WHEN s.online_security IS DISTINCT FROM l.online_security THEN 'online_security' END,
        CASE WHEN s.online_backup IS DISTINCT FROM l.online_backup THEN 'online_backup' END,
        CASE WHEN s.device_protection IS DISTINCT FROM l.device_protection THEN 'device_protection' END,
        CASE WHEN s.tech_support IS DISTINCT FROM l.tech_support THEN 'tech_support' END,
        CASE WHEN s.streaming_tv IS DISTINCT FROM l.streaming_tv THEN 'streaming_tv' END,
        CASE WHEN s.streaming_movies IS DISTINCT FROM l.streaming_movies THEN 'streaming_movies' END,
        CASE WHEN s.churn IS DISTINCT FROM l.churn THEN 'churn' END
    ], lambda name: name IS NOT NULL) AS differing
    FROM stored_ids s FULL JOIN load_customer_store l USING (customer_id)
)
SELECT customer_id,
    CASE
        WHEN added THEN 'added'
        WHEN dropped THEN 'dropped'
        WHEN complete.customer_id IS NULL THEN 'completed'
        WHEN len(differing) > 0 THEN 'changed'
    END AS change_type,
    if(added OR dropped, [], differing) AS changed_columns
FROM compared LEFT JOIN customer_analysis_table complete USING (customer_id)
WHERE change_type IS NOT NULL
