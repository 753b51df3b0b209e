-- uses: overall_churn_rate, churn_by_contract, churn_by_internet_service, tenure_by_churn
-- uses: monthly_charges_by_churn, top_churn_segments, monthly_revenue_at_risk, new_unsupported_churn
-- uses: churn_by_addon_count, churn_by_paperless_billing, churn_by_tech_support, churn_by_senior_status
-- uses: churn_by_payment_method
SELECT question, group_1, group_2, unnest(measures) AS measure, unnest(amounts)::DOUBLE AS amount
FROM (
    SELECT 1, NULL, NULL, ['churn_rate_pct'], [a.churn_rate_pct]
    FROM overall_churn_rate a
    UNION ALL SELECT 2, contract::VARCHAR, NULL, ['total_customers', 'churn_rate_pct'], [a.total_customers, a.churn_rate_pct]
    FROM churn_by_contract a
    UNION ALL SELECT 3, internet_service::VARCHAR, NULL, ['total_customers', 'churn_rate_pct'], [a.total_customers, a.churn_rate_pct]
    FROM churn_by_internet_service a
    UNION ALL SELECT 4, churn::VARCHAR, NULL, ['avg_tenure_months'], [a.avg_tenure_months]
    FROM tenure_by_churn a
    UNION ALL SELECT 5, churn::VARCHAR, NULL, ['avg_monthly_charges'], [a.avg_monthly_charges]
    FROM monthly_charges_by_churn a
    UNION ALL SELECT 6, contract::VARCHAR, payment_method::VARCHAR, ['total_customers', 'churn_rate_pct'], [a.total_customers, a.churn_rate_pct]
    FROM top_churn_segments a
    UNION ALL SELECT 7, NULL, NULL, ['monthly_revenue_at_risk'], [a.monthly_revenue_at_risk]
    FROM monthly_revenue_at_risk a
    UNION ALL SELECT 8, NULL, NULL, ['segment_size', 'churn_rate_pct'], [a.segment_size, a.churn_rate_pct]
    FROM new_unsupported_churn a
    UNION ALL SELECT 9, num_addon_services::VARCHAR, NULL, ['total_customers', 'churn_rate_pct'], [a.total_customers, a.churn_rate_pct]
    FROM churn_by_addon_count a
    UNION ALL SELECT 10, paperless_billing::VARCHAR, NULL, ['total_customers', 'churn_rate_pct'], [a.total_customers, a.churn_rate_pct]
    FROM churn_by_paperless_billing a
    UNION ALL SELECT 11, tech_support::VARCHAR, NULL, ['total_customers', 'churn_rate_pct'], [a.total_customers, a.churn_rate_pct]
    FROM churn_by_tech_support a
    UNION ALL SELECT 12, senior_citizen::VARCHAR, NULL, ['total_customers', 'churn_rate_pct'], [a.total_customers, a.churn_rate_pct]
    FROM churn_by_senior_status a
    UNION ALL SELECT 13, payment_method::VARCHAR, NULL, ['total_customers', 'churn_rate_pct'], [a.total_customers, a.churn_rate_pct]
    FROM churn_by_payment_method a
) answers (question, group_1, group_2, measures, amounts)
