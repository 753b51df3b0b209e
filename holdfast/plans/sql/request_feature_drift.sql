-- uses: request_inputs, distinct_requests
SELECT make_timestamp(epoch_us(requested_at))::DATE AS request_day, feature, count(*) AS request_count,
    avg(value) AS mean_value, (avg(value) - scaler_mean) / scaler_std AS mean_shift
FROM request_inputs JOIN distinct_requests USING (request_id)
WHERE NOT completed
GROUP BY request_day, feature, scaler_mean, scaler_std
