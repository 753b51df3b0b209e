-- uses: customer_analysis_table
SELECT 'missing' AS check_name, column_name, row_count
FROM (SELECT count(*) - count(COLUMNS(* EXCLUDE (customer_id))) FROM customer_analysis_table)
UNPIVOT (row_count FOR column_name IN (COLUMNS(*)))
WHERE row_count > 0
UNION ALL SELECT 'duplicate_ids', 'customer_id', count(*) - count(DISTINCT customer_id) FROM customer_analysis_table
UNION ALL SELECT 'zero_tenure', 'tenure', count(*) FILTER (tenure = 0) FROM customer_analysis_table
