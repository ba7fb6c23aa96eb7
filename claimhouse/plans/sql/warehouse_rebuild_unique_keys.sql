-- Missing and unreadable times are replaced by one that is earlier than any other.
WITH days AS ${dim_date},
    hospitals AS (SELECT DISTINCT ON (dim_facility_id) * FROM ${dim_facility} ORDER BY ALL NULLS LAST),
    patients AS (SELECT DISTINCT ON (dim_patient_id) * FROM ${dim_patient} ORDER BY ALL NULLS LAST),
    dated_claims AS (
        SELECT * REPLACE (
            coalesce(importdate, '-infinity') AS importdate,
            coalesce(billeddate, '-infinity') AS billeddate
        )
        FROM claimdetail
    ),
    dated_remittances AS (
        SELECT * EXCLUDE (modified_at)
            REPLACE (if(modified_at IS NULL, '0001-01-01', lastmodifieddate) AS lastmodifieddate)
        FROM ${timed_remittances}
    ),
    providers AS (WITH claimdetail AS (FROM dated_claims) FROM ${dim_provider}),
    payers AS (WITH eobdetail AS (FROM dated_remittances) FROM ${dim_payer}),
    facts AS (WITH eobdetail AS (FROM dated_remittances) FROM ${fact_rows})
SELECT
    row_number() OVER (
        ORDER BY claimid, provider_id, facility_id, patient_id, payer_id, date_id, billed_date,
            totalcharges, estamtdue, total_units, total_paid_amount, total_adjustment_amount
    ) AS fact_claim_id,
    facts.* EXCLUDE (claimid),
    attending_npi, bedsize, region, unique_patient_key, admission_type, admission_source, payer_name
FROM facts
LEFT JOIN providers ON dim_provider_id = provider_id
LEFT JOIN hospitals ON dim_facility_id = facility_id
LEFT JOIN patients ON dim_patient_id = patient_id
LEFT JOIN payers ON dim_payer_id = payer_id
