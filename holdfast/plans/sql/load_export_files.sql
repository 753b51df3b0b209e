WITH bodies AS (
    SELECT file_name, line_no,
        regexp_replace(if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text), '\r$', '') AS body
    FROM branch_export_lines
), records AS (
    SELECT file_name, line_no, list_transform(
        regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda cell: CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END) AS cells
    FROM bodies
    WHERE body <> '' AND regexp_full_match(body, '("([^"]|"")*"|[^",\r\n]*)(,("([^"]|"")*"|[^",\r\n]*))*')
), headers AS (
    SELECT file_name, len(cells) AS cell_count, list_transform([
        'customerID', 'gender', 'SeniorCitizen', 'Partner', 'Dependents', 'tenure', 'Contract', 'PaperlessBilling',
        'PaymentMethod', 'MonthlyCharges', 'TotalCharges', 'PhoneService', 'MultipleLines', 'InternetService',
        'OnlineSecurity', 'OnlineBackup', 'DeviceProtection', 'TechSupport', 'StreamingTV', 'StreamingMovies', 'Churn'
    ], lambda name: list_position(cells, name)) AS places
    FROM records
    WHERE line_no = 1
), ordered AS (
    SELECT file_name, line_no, list_transform(places, lambda place: records.cells[place]) AS cells
    FROM records JOIN headers USING (file_name)
    WHERE line_no <> 1 AND len(records.cells) = cell_count AND list_count(places) = 21
), loaded_cells AS (
    SELECT cells FROM ordered
    WHERE NOT regexp_full_match(cells[1], ' *')
    QUALIFY row_number() OVER (PARTITION BY cells[1] ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT * FROM (
    -- includes: typed_cells
)
