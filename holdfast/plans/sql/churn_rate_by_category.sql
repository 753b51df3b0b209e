-- uses: labelled_customers
SELECT column_name, category, count(*) AS customer_count, 100 * avg(churn_binary) AS churn_rate_pct
FROM labelled_customers
UNPIVOT (category FOR column_name IN (contract, internet_service, payment_method, tech_support, paperless_billing))
GROUP BY ALL
