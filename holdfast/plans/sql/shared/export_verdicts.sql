-- uses: export_records
SELECT *,
    CASE
        WHEN cells IS NULL THEN 'malformed'
        WHEN regexp_full_match(cells[1], ' *') THEN 'missing_id'
        WHEN row_number() OVER (PARTITION BY cells[1] ORDER BY file_name DESC, line_no DESC) > 1 THEN 'superseded'
    END AS reason
FROM export_records
