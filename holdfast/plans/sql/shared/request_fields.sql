-- uses: distinct_requests
-- The last value of each top-level field, as text and, where it can be read as one, as a number.
WITH last_values AS (
    SELECT request_id, key AS name, type, coalesce(value ->> '$', 'null') AS content
    FROM distinct_requests, json_each(body)
    QUALIFY row_number() OVER (PARTITION BY request_id, key ORDER BY id DESC) = 1
)
SELECT request_id, name, content,
    CASE
        WHEN type = 'BOOLEAN' THEN (content = 'true')::DOUBLE
        WHEN regexp_full_match(content, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(content AS DOUBLE)) THEN TRY_CAST(content AS DOUBLE)
    END AS amount
FROM last_values
