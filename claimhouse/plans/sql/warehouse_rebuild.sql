SELECT 'dim_date' AS table_name, count(*) AS row_count, count(DISTINCT dim_date_id) AS distinct_keys
FROM ${dim_date}
UNION ALL SELECT 'dim_provider', count(*), count(DISTINCT dim_provider_id) FROM ${dim_provider}
UNION ALL SELECT 'dim_facility', count(*), count(DISTINCT dim_facility_id) FROM ${dim_facility}
UNION ALL SELECT 'dim_patient', count(*), count(DISTINCT dim_patient_id) FROM ${dim_patient}
UNION ALL SELECT 'dim_payer', count(*), count(DISTINCT dim_payer_id) FROM ${dim_payer}
UNION ALL SELECT 'fact_claims', count(*), count(DISTINCT fact_claim_id) FROM ${fact_claims}
