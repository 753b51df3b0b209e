-- uses: typed_updates
WITH raw_cells AS (
    FROM (SELECT DISTINCT * EXCLUDE (exported_at) FROM customer_updates)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (update_id))))
), verdicts AS (
    SELECT column_name,
        CASE
            WHEN cell IS NULL OR regexp_full_match(cell, ' *') THEN 'missing'
            WHEN CASE column_name
                WHEN 'senior_citizen' THEN senior_citizen IS NULL
                WHEN 'tenure' THEN tenure IS NULL
                WHEN 'monthly_charges' THEN monthly_charges IS NULL
                WHEN 'total_charges' THEN total_charges IS NULL
            END THEN 'unreadable'
            WHEN CASE
                WHEN column_name = 'senior_citizen' THEN senior_citizen NOT IN (0, 1)
                WHEN column_name = 'tenure' THEN tenure NOT BETWEEN 0 AND 1000
                WHEN column_name IN ('partner', 'dependents', 'paperless_billing', 'churn') THEN cell NOT IN ('Yes', 'No')
                WHEN column_name = 'contract' THEN cell NOT IN ('Month-to-month', 'One year', 'Two year')
                WHEN column_name = 'internet_service' THEN cell NOT IN ('DSL', 'Fiber optic', 'No')
                WHEN column_name = 'payment_method' THEN cell NOT IN
                    ('Electronic check', 'Mailed check', 'Bank transfer (automatic)', 'Credit card (automatic)')
            END THEN 'unexpected'
            ELSE 'ok'
        END AS verdict
    FROM raw_cells JOIN typed_updates USING (update_id)
)
SELECT column_name,
    count(*) FILTER (verdict = 'missing') AS missing_count,
    count(*) FILTER (verdict = 'unreadable') AS unreadable_count,
    count(*) FILTER (verdict = 'unexpected') AS unexpected_count,
    count(*) FILTER (verdict = 'ok') AS ok_count
FROM (SELECT column_name FROM (DESCRIBE customer_updates) WHERE column_name NOT IN ('update_id', 'exported_at'))
LEFT JOIN verdicts USING (column_name)
GROUP BY column_name
