-- uses: export_records
SELECT cells[1] AS customer_id, count(*) AS line_count, count(DISTINCT file_name) AS file_count,
    count(DISTINCT cells) AS version_count
FROM export_records
WHERE NOT regexp_full_match(cells[1], ' *')
GROUP BY ALL
HAVING count(*) > 1
