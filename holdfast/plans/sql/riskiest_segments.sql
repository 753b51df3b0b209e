-- uses: labelled_customers
WITH cells AS (
    SELECT customer_id, churn_binary, name, value
    FROM labelled_customers
    UNPIVOT (value FOR name IN (contract, internet_service, paperless_billing, payment_method, tech_support, tenure_bucket))
), segments AS (
    SELECT a.name AS column_a, a.value AS value_a, b.name AS column_b, b.value AS value_b, count(*) AS customer_count,
        (20000 * sum(a.churn_binary) + count(*)) // (2 * count(*)) / 100 AS churn_rate_pct
    FROM cells a JOIN cells b ON a.customer_id = b.customer_id AND a.name < b.name
    GROUP BY ALL
    HAVING count(*) >= 30
)
SELECT *, (rank() OVER (ORDER BY churn_rate_pct DESC))::INTEGER AS risk_rank FROM segments
