-- uses: logistic_scores
SELECT whole.risk_level AS full_level, form.risk_level AS form_level, count(*) AS customer_count,
    avg(form.p - whole.p) AS mean_shift, max(abs(form.p - whole.p)) AS max_abs_shift
FROM logistic_scores whole JOIN logistic_scores form USING (record_id)
WHERE whole.origin = 'stored' AND form.origin = 'form'
GROUP BY ALL
