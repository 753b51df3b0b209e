-- uses: measured_values
WITH ranges AS (
    SELECT column_name, min(value) AS low, max(value) AS high
    FROM measured_values WHERE column_name <> 'churn_binary' GROUP BY column_name
), counts AS (
    SELECT column_name,
        CASE WHEN low = high THEN 0 ELSE least(29, floor(30 * (value - low) / (high - low) + 1e-9)) END AS bin_no,
        count(*) AS n
    FROM measured_values JOIN ranges USING (column_name) GROUP BY ALL
)
SELECT column_name, bin_no::INTEGER AS bin_no, low + bin_no * (high - low) / 30 AS lower_edge,
    low + (bin_no + 1) * (high - low) / 30 AS upper_edge, coalesce(n, 0) AS customer_count
FROM (SELECT *, unnest(range(30)) AS bin_no FROM ranges) LEFT JOIN counts USING (column_name, bin_no)
