-- uses: derived_features
SELECT origin, record_id, source_column, category
FROM derived_features
UNPIVOT (category FOR source_column IN (
        gender, multiple_lines, internet_service, online_security, online_backup, device_protection, tech_support,
        streaming_tv, streaming_movies, payment_method, tenure_group))
