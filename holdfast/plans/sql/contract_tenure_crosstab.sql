-- uses: labelled_customers
SELECT contract, tenure_bucket, count(*) AS customer_count,
    100 * avg((churn = 'No')::INTEGER) AS no_pct, 100 * avg(churn_binary) AS yes_pct
FROM labelled_customers
WHERE contract IS NOT NULL AND churn IS NOT NULL AND tenure_bucket IS NOT NULL
GROUP BY ALL
