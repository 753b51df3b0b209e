-- The rows of loaded_cells, each a list of 21 cells in the store's order, converted to the store's types.
WITH named AS (
    SELECT cells[1] AS customer_id, cells[2] AS gender, cells[3] AS senior_citizen, cells[4] AS partner,
        cells[5] AS dependents, cells[6] AS tenure, cells[7] AS contract, cells[8] AS paperless_billing,
        cells[9] AS payment_method, cells[10] AS monthly_charges, cells[11] AS total_charges,
        cells[12] AS phone_service, cells[13] AS multiple_lines, cells[14] AS internet_service,
        cells[15] AS online_security, cells[16] AS online_backup, cells[17] AS device_protection,
        cells[18] AS tech_support, cells[19] AS streaming_tv, cells[20] AS streaming_movies, cells[21] AS churn
    FROM loaded_cells
),
numbers AS (
    SELECT *, list_transform([senior_citizen, tenure, monthly_charges, total_charges], lambda cell:
        CASE WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(cell AS DOUBLE)) THEN TRY_CAST(cell AS DOUBLE) END) AS n
    FROM named
)
SELECT customer_id, nullif(gender, '') AS gender,
    CASE WHEN n[1] = floor(n[1]) THEN TRY_CAST(n[1] AS INTEGER) END AS senior_citizen,
    nullif(partner, '') AS partner, nullif(dependents, '') AS dependents,
    CASE WHEN n[2] = floor(n[2]) THEN TRY_CAST(n[2] AS INTEGER) END AS tenure,
    nullif(contract, '') AS contract, nullif(paperless_billing, '') AS paperless_billing,
    nullif(payment_method, '') AS payment_method, n[3] AS monthly_charges, n[4] AS total_charges,
    nullif(phone_service, '') AS phone_service, nullif(multiple_lines, '') AS multiple_lines,
    nullif(internet_service, '') AS internet_service, nullif(online_security, '') AS online_security,
    nullif(online_backup, '') AS online_backup, nullif(device_protection, '') AS device_protection,
    nullif(tech_support, '') AS tech_support, nullif(streaming_tv, '') AS streaming_tv,
    nullif(streaming_movies, '') AS streaming_movies, nullif(churn, '') AS churn
FROM numbers
