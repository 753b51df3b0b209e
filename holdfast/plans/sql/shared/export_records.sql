-- Every data line of the export. Cells are null unless the line is one well-quoted record of 21 cells.
WITH bodies AS (
    SELECT *, regexp_replace(line_text, '\r$', '') AS body FROM export_lines WHERE line_no <> 1
)
SELECT file_name, line_no, line_text,
    CASE WHEN regexp_full_match(body, '("([^"]|"")*"|[^",\r\n]*)(,("([^"]|"")*"|[^",\r\n]*)){20}') THEN
        list_transform(
            regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda cell: CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END)
    END AS cells
FROM bodies
WHERE body <> ''
