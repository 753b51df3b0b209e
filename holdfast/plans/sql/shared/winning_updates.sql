-- uses: typed_updates
SELECT * EXCLUDE (update_id, exported_at)
FROM typed_updates
WHERE NOT regexp_full_match(customer_id, ' *')
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY exported_at DESC NULLS LAST, update_id DESC) = 1
