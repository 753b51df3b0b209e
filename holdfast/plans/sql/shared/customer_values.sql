-- uses: derived_features, customer_categories
-- A record's known values by feature name. All other features are 0.
SELECT origin, record_id, feature, value::DOUBLE AS value
FROM derived_features
UNPIVOT (value FOR feature IN (
        senior_citizen, partner, dependents, tenure, paperless_billing, monthly_charges, total_charges, phone_service,
        total_services, avg_monthly_spend_ratio, combined_risk_flag, payment_risk_flag, contract_ordinal))
UNION ALL SELECT origin, record_id, source_column || '_' || category, 1 FROM customer_categories
