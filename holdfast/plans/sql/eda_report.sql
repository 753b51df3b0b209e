-- uses: data_quality_report, numeric_histograms, churn_rate_by_category, correlation_matrix, contract_tenure_crosstab
SELECT 'quality' AS section, check_name AS item_1, column_name AS item_2, row_count::DOUBLE AS amount FROM data_quality_report
UNION ALL SELECT 'histogram', column_name, bin_no::VARCHAR, customer_count FROM numeric_histograms
UNION ALL SELECT 'category', column_name, category, churn_rate_pct FROM churn_rate_by_category
UNION ALL SELECT 'correlation', column_a, column_b, correlation FROM correlation_matrix
UNION ALL SELECT 'segment', contract, tenure_bucket, yes_pct FROM contract_tenure_crosstab
UNION ALL SELECT 'overall', 'churn', 'Yes', 100 * avg(churn_binary) FROM labelled_customers
