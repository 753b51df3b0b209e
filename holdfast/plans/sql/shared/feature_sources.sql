-- The numeric features and the categorical columns, in the order of the feature list.
SELECT
    ['senior_citizen', 'partner', 'dependents', 'tenure', 'paperless_billing', 'monthly_charges', 'total_charges', 'phone_service',
        'total_services', 'avg_monthly_spend_ratio', 'combined_risk_flag', 'payment_risk_flag', 'contract_ordinal'] AS numeric_names,
    ['gender', 'multiple_lines', 'internet_service', 'online_security', 'online_backup', 'device_protection', 'tech_support',
        'streaming_tv', 'streaming_movies', 'payment_method', 'tenure_group'] AS categorical_names
