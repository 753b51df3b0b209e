-- uses: engineer_features
SELECT feature, feature_value, count(*) AS customer_count, 100 * avg(churn_binary) AS churn_rate_pct,
    avg(churn_binary) / (SELECT nullif(avg(churn_binary), 0) FROM engineer_features) AS lift
FROM (
    SELECT churn_binary,
        COLUMNS(['tenure_group', 'total_services', 'combined_risk_flag', 'payment_risk_flag', 'contract_ordinal'])::VARCHAR
    FROM engineer_features
) UNPIVOT INCLUDE NULLS (feature_value FOR feature IN (COLUMNS(* EXCLUDE (churn_binary))))
GROUP BY feature, feature_value
