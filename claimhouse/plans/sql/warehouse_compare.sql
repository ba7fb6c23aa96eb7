-- Each row is reduced to a hash of its columns, so that all six tables can be compared at once.
WITH all_claims AS (FROM claimdetail UNION ALL FROM claimdetail_delta),
    all_lines AS (FROM claimchargedetail UNION ALL FROM claimchargedetail_delta),
    all_remittances AS (FROM eobdetail UNION ALL FROM eobdetail_delta),
    all_hospitals AS (FROM facilitydetail UNION ALL FROM facilitydetail_delta),
    refreshed (table_name, content) AS (
        SELECT 'dim_date', hash(full_date) FROM ${refresh_dim_date}
        UNION ALL SELECT 'dim_provider', hash(held) FROM ${refresh_dim_provider} AS held
        UNION ALL SELECT 'dim_facility', hash(held) FROM ${refresh_dim_facility} AS held
        UNION ALL SELECT 'dim_patient', hash(held) FROM ${refresh_dim_patient} AS held
        UNION ALL SELECT 'dim_payer', hash(held) FROM ${refresh_dim_payer} AS held
        UNION ALL SELECT 'fact_claims', hash(held)
        FROM (SELECT * EXCLUDE (date_id) FROM ${warehouse_refresh}) AS held
    ),
    rebuilt (table_name, content) AS (
        WITH claimdetail AS (FROM all_claims),
            claimchargedetail AS (FROM all_lines),
            eobdetail AS (FROM all_remittances),
            facilitydetail AS (FROM all_hospitals)
        SELECT 'dim_date', hash(full_date) FROM ${dim_date}
        UNION ALL SELECT 'dim_provider', hash(held) FROM ${dim_provider} AS held
        UNION ALL SELECT 'dim_facility', hash(held) FROM ${dim_facility} AS held
        UNION ALL SELECT 'dim_patient', hash(held) FROM ${dim_patient} AS held
        UNION ALL SELECT 'dim_payer', hash(held) FROM ${dim_payer} AS held
        UNION ALL SELECT 'fact_claims', hash(held)
        FROM (SELECT * EXCLUDE (claimid, date_id) FROM ${fact_with_claim_ids}) AS held
    ),
    verdicts AS (
        SELECT table_name, 'both' AS held_by FROM (FROM refreshed INTERSECT ALL FROM rebuilt)
        UNION ALL SELECT table_name, 'first' FROM (FROM refreshed EXCEPT ALL FROM rebuilt)
        UNION ALL SELECT table_name, 'second' FROM (FROM rebuilt EXCEPT ALL FROM refreshed)
        UNION ALL SELECT unnest([
            'dim_date', 'dim_provider', 'dim_facility', 'dim_patient', 'dim_payer', 'fact_claims'
        ]), 'neither'
    )
SELECT table_name,
    count(*) FILTER (held_by = 'both') AS common_rows,
    count(*) FILTER (held_by = 'first') AS only_first,
    count(*) FILTER (held_by = 'second') AS only_second
FROM verdicts
GROUP BY table_name
