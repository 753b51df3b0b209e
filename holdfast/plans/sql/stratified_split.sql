-- uses: labelled_customers
SELECT customer_id, churn_binary,
    CASE WHEN row_number() OVER (PARTITION BY churn_binary ORDER BY md5('42|' || customer_id), customer_id)
        <= round(count(*) OVER (PARTITION BY churn_binary) / 5) THEN 'test' ELSE 'train' END AS subset
FROM labelled_customers
