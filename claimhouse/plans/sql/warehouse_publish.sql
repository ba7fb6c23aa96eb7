WITH all_claims AS (FROM claimdetail UNION ALL FROM claimdetail_delta),
    all_lines AS (FROM claimchargedetail UNION ALL FROM claimchargedetail_delta),
    all_remittances AS (FROM eobdetail UNION ALL FROM eobdetail_delta),
    all_hospitals AS (FROM facilitydetail UNION ALL FROM facilitydetail_delta),
    loads AS (
        SELECT 1 AS load_number, * FROM ${warehouse_rebuild}
        UNION ALL SELECT 2, 'dim_date', count(*), count(DISTINCT dim_date_id)
        FROM ${refresh_dim_date}
        UNION ALL SELECT 2, 'dim_provider', count(*), count(DISTINCT dim_provider_id)
        FROM ${refresh_dim_provider}
        UNION ALL SELECT 2, 'dim_facility', count(*), count(DISTINCT dim_facility_id)
        FROM ${refresh_dim_facility}
        UNION ALL SELECT 2, 'dim_patient', count(*), count(DISTINCT dim_patient_id)
        FROM ${refresh_dim_patient}
        UNION ALL SELECT 2, 'dim_payer', count(*), count(DISTINCT dim_payer_id)
        FROM ${refresh_dim_payer}
        UNION ALL SELECT 2, 'fact_claims', count(*), count(*) FROM ${warehouse_refresh}
        UNION ALL SELECT 3, * FROM (
            WITH claimdetail AS (FROM all_claims),
                claimchargedetail AS (FROM all_lines),
                eobdetail AS (FROM all_remittances),
                facilitydetail AS (FROM all_hospitals)
            FROM ${warehouse_rebuild}
        )
    ),
    widths (table_name, column_count) AS (
        VALUES ('dim_date', 10), ('dim_provider', 4), ('dim_facility', 7), ('dim_patient', 4),
            ('dim_payer', 2), ('fact_claims', 12)
    )
SELECT load_number, table_name, column_count, row_count, distinct_keys
FROM loads JOIN widths USING (table_name)
