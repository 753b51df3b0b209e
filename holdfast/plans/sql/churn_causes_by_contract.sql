-- uses: linear_shares, account_risks
SELECT contract, feature, count(*) AS customer_count, 100 * count(*) / sum(count(*)) OVER (PARTITION BY contract) AS share_pct,
    avg(contribution) AS mean_contribution
FROM (
    FROM linear_shares
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY round(contribution, 9) DESC, feature_no) = 1
) JOIN account_risks USING (customer_id)
WHERE risk_level = 'High'
GROUP BY contract, feature
