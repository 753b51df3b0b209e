-- uses: export_verdicts
SELECT file_name, line_no, reason, CASE WHEN reason = 'superseded' THEN cells[1] END AS customer_id, line_text
FROM export_verdicts
WHERE reason IS NOT NULL
