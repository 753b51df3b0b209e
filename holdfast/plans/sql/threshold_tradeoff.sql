-- uses: outcomes
WITH judged AS (
    SELECT *, churn_probability > threshold_pct / 100 AS flagged
    FROM (SELECT model_name, unnest(range(101))::INTEGER AS threshold_pct FROM saved_models)
    LEFT JOIN (FROM outcomes JOIN accounts USING (customer_id)) USING (model_name)
)
SELECT model_name, threshold_pct,
    count(*) FILTER (actual = 1 AND flagged) AS caught_count,
    count(*) FILTER (actual = 1 AND NOT flagged) AS missed_count,
    count(*) FILTER (actual = 0 AND flagged) AS false_alarm_count,
    coalesce(2 * caught_count / nullif(2 * caught_count + missed_count + false_alarm_count, 0), 0) AS f1_score,
    round(coalesce(sum(monthly_charges::DECIMAL(30, 9)) FILTER (actual = 1 AND NOT flagged), 0), 2)::DOUBLE
        AS missed_monthly_revenue
FROM judged
GROUP BY model_name, threshold_pct
