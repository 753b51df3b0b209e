-- uses: score_stored_customers, load_customer_store
WITH followed AS (
    SELECT model_name, accounts.monthly_charges, later.churn IS NOT DISTINCT FROM 'Yes' AS has_left,
        10 * (row_number() OVER (PARTITION BY model_name ORDER BY round(churn_probability, 6) DESC, customer_id) - 1)
            // count(*) OVER (PARTITION BY model_name) + 1 AS decile
    FROM score_stored_customers JOIN accounts USING (customer_id) JOIN load_customer_store later USING (customer_id)
    WHERE customer_id NOT IN (SELECT customer_id FROM churn_status WHERE churn = 'Yes')
), deciles AS (
    SELECT model_name, decile::INTEGER AS decile, count(*) AS customer_count, count(*) FILTER (has_left) AS leaver_count,
        coalesce(round(sum(monthly_charges::DECIMAL(28, 12)) FILTER (has_left), 2), 0)::DOUBLE AS lost_monthly_revenue
    FROM followed
    GROUP BY ALL
)
SELECT *, sum(leaver_count) OVER (model ORDER BY decile) / nullif(sum(leaver_count) OVER model, 0) AS reached_share,
    leaver_count / customer_count / (nullif(sum(leaver_count) OVER model, 0) / sum(customer_count) OVER model) AS lift
FROM deciles
WINDOW model AS (PARTITION BY model_name)
