-- uses: labelled_customers
FROM (SELECT customer_id, tenure::DOUBLE AS tenure, monthly_charges, total_charges, churn_binary::DOUBLE AS churn_binary
    FROM labelled_customers)
UNPIVOT (value FOR column_name IN (tenure, monthly_charges, total_charges, churn_binary))
