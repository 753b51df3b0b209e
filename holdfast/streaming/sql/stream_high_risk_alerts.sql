-- uses: typed_updates, logistic_scores
SELECT update_id, customer_id, stored.risk_level AS previous_level, round(fresh.p, 4) AS churn_probability
FROM typed_updates
JOIN (FROM logistic_scores WHERE origin = 'update') fresh ON fresh.record_id = update_id::VARCHAR
LEFT JOIN (FROM logistic_scores WHERE origin = 'stored') stored ON stored.record_id = customer_id
WHERE NOT regexp_full_match(customer_id, ' *') AND churn IS DISTINCT FROM 'Yes'
    AND fresh.risk_level = 'High' AND stored.risk_level IS DISTINCT FROM 'High'
