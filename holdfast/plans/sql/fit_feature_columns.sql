-- uses: feature_sources, customer_categories
WITH categories AS (
    SELECT DISTINCT source_column, category
    FROM customer_categories
    WHERE origin = 'stored' AND record_id IN (SELECT customer_id FROM churn_status)
), listed AS (
    SELECT generate_subscripts(numeric_names, 1) AS place, unnest(numeric_names) AS feature,
        NULL AS source_column, NULL AS category
    FROM feature_sources
    UNION ALL
    SELECT 100 + list_position((SELECT categorical_names FROM feature_sources), source_column),
        source_column || '_' || category, source_column, category
    FROM categories
    QUALIFY category > min(category) OVER (PARTITION BY source_column)
)
SELECT (row_number() OVER (ORDER BY place, category))::INTEGER AS feature_no, feature, source_column, category FROM listed
