-- Every id of any store table, with null attributes where a table lacks it.
SELECT *
FROM customers
FULL JOIN accounts USING (customer_id)
FULL JOIN services USING (customer_id)
FULL JOIN churn_status USING (customer_id)
