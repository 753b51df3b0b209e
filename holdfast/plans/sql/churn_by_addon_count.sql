SELECT len(list_filter(
        [online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies],
        lambda taken: taken = 'Yes'))::INTEGER AS num_addon_services, count(*) AS total_customers,
    (20000 * count(*) FILTER (churn = 'Yes') + count(*)) // nullif(2 * count(*), 0) / 100 AS churn_rate_pct
FROM services JOIN churn_status USING (customer_id)
GROUP BY num_addon_services
