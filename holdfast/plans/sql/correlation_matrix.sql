-- uses: measured_values
WITH names (name) AS (VALUES ('tenure'), ('monthly_charges'), ('total_charges'), ('churn_binary')),
found AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS n,
        CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS correlation
    FROM measured_values a JOIN measured_values b USING (customer_id)
    GROUP BY ALL
)
SELECT column_a, column_b, coalesce(n, 0) AS pair_count, correlation
FROM (SELECT name AS column_a, unnest((SELECT list(name) FROM names)) AS column_b FROM names)
LEFT JOIN found USING (column_a, column_b)
