SELECT
    (SELECT count(*) FROM ${check_duplicate_keys} WHERE dimension = 'dim_provider')
        AS duplicate_provider_keys,
    (SELECT count(*) FROM ${check_duplicate_keys} WHERE dimension = 'dim_payer')
        AS duplicate_payer_keys,
    (SELECT count(*) FROM ${current_claims}) AS staging_claims,
    count(*) AS fact_rows,
    sum((provider_id = 0)::INTEGER)::BIGINT AS missing_provider,
    sum((patient_id = 'unknown')::INTEGER)::BIGINT AS missing_patient,
    sum((payer_id = 'unknown')::INTEGER)::BIGINT AS missing_payer,
    sum((date_id = 0)::INTEGER)::BIGINT AS missing_date,
    (SELECT sum((billeddate IS NULL)::INTEGER)::BIGINT FROM claimdetail) AS source_missing_date
FROM ${fact_claims}
