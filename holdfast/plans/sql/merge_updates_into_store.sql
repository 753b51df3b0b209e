-- uses: stored_ids, winning_updates, customer_analysis_table
SELECT *, 'kept' AS change_type FROM stored_ids ANTI JOIN winning_updates USING (customer_id)
UNION ALL
SELECT *,
    CASE
        WHEN customer_id NOT IN (SELECT customer_id FROM stored_ids) THEN 'inserted'
        WHEN customer_id IN (SELECT customer_id FROM (FROM winning_updates INTERSECT FROM customer_analysis_table))
            THEN 'unchanged'
        ELSE 'updated'
    END
FROM winning_updates
