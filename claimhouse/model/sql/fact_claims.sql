SELECT
    row_number() OVER (
        ORDER BY claimid, provider_id, facility_id, patient_id, payer_id, date_id, billed_date,
            totalcharges, estamtdue, total_units, total_paid_amount, total_adjustment_amount
    ) AS fact_claim_id,
    * EXCLUDE (claimid)
FROM ${fact_with_claim_ids}
