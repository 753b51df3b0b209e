-- uses: linear_shares, account_risks
WITH reasons AS (
    SELECT customer_id, list(
        feature || CASE WHEN contribution > 0 THEN ' increases' ELSE ' decreases' END || ' churn risk'
        ORDER BY round(abs(contribution), 9) DESC, feature_no)[1:3] AS top_reasons
    FROM linear_shares GROUP BY customer_id
)
SELECT contract,
    (row_number() OVER (PARTITION BY contract ORDER BY round(p * monthly_charges, 6) DESC, customer_id))::INTEGER AS call_rank,
    customer_id, p * monthly_charges AS expected_monthly_loss, risk_level, printf('%.1f%%', 100 * p) AS probability_text,
    top_reasons
FROM account_risks JOIN reasons USING (customer_id)
WHERE active AND monthly_charges IS NOT NULL
QUALIFY call_rank <= 100
