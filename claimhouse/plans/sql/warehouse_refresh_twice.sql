WITH known_days AS ${refresh_dim_date},
    known_hospitals AS ${refresh_dim_facility},
    known_patients AS ${refresh_dim_patient},
    days AS (
        SELECT dim_date_id, full_date FROM known_days
        UNION ALL
        SELECT (SELECT count(*) FROM known_days) + row_number() OVER (ORDER BY full_date), full_date
        FROM (WITH claimdetail AS (FROM claimdetail_delta2) FROM ${dim_date})
        ANTI JOIN known_days USING (full_date)
    ),
    hospitals AS (
        FROM known_hospitals
        UNION ALL
        FROM (WITH facilitydetail AS (FROM facilitydetail_delta2) FROM ${dim_facility}) AS incoming
        ANTI JOIN known_hospitals AS known
            ON known.dim_facility_id IS NOT DISTINCT FROM incoming.dim_facility_id
    ),
    patients AS (
        FROM known_patients
        UNION ALL
        FROM (WITH claimdetail AS (FROM claimdetail_delta2) FROM ${dim_patient}) AS incoming
        ANTI JOIN known_patients AS known
            ON known.dim_patient_id IS NOT DISTINCT FROM incoming.dim_patient_id
    ),
    all_claims AS (
        FROM claimdetail UNION ALL FROM claimdetail_delta UNION ALL FROM claimdetail_delta2
    ),
    all_lines AS (
        FROM claimchargedetail
        UNION ALL FROM claimchargedetail_delta
        UNION ALL FROM claimchargedetail_delta2
    ),
    all_remittances AS (FROM eobdetail UNION ALL FROM eobdetail_delta UNION ALL FROM eobdetail_delta2),
    providers AS (WITH claimdetail AS (FROM all_claims) FROM ${dim_provider}),
    payers AS (WITH eobdetail AS (FROM all_remittances) FROM ${dim_payer})
SELECT * EXCLUDE (claimid),
    (SELECT max(attending_npi) FROM providers WHERE dim_provider_id = provider_id) AS attending_npi,
    (SELECT max(bedsize) FROM hospitals WHERE dim_facility_id = facility_id) AS bedsize,
    (SELECT max(admission_type) FROM patients WHERE dim_patient_id = patient_id) AS admission_type,
    (SELECT max(payer_name) FROM payers WHERE dim_payer_id = payer_id) AS payer_name
FROM (
    WITH claimdetail AS (FROM all_claims),
        claimchargedetail AS (FROM all_lines),
        eobdetail AS (FROM all_remittances)
    FROM ${fact_rows}
)
