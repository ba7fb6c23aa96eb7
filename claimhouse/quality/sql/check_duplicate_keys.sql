SELECT dimension, key_value, count(*) AS row_count
FROM (
    SELECT 'dim_date' AS dimension, dim_date_id::VARCHAR AS key_value FROM ${dim_date}
    UNION ALL SELECT 'dim_provider', dim_provider_id::VARCHAR FROM ${dim_provider}
    UNION ALL SELECT 'dim_facility', dim_facility_id::VARCHAR FROM ${dim_facility}
    UNION ALL SELECT 'dim_patient', dim_patient_id FROM ${dim_patient}
    UNION ALL SELECT 'dim_payer', dim_payer_id FROM ${dim_payer}
)
GROUP BY ALL
HAVING row_count > 1
