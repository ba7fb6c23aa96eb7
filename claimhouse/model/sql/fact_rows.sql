-- The fact without ids, looked up in the relations days, hospitals and patients of the caller.
SELECT header.claimid,
    coalesce(providerid, 0) AS provider_id,
    coalesce(dim_facility_id, 0) AS facility_id,
    coalesce(patient_key, 'unknown') AS patient_id,
    coalesce(eobpayerid, 'unknown') AS payer_id,
    coalesce(dim_date_id, 0) AS date_id,
    billeddate::DATE AS billed_date,
    totalcharges, estamtdue, total_units,
    coalesce(total_paid_amount, 0) AS total_paid_amount,
    coalesce(total_adjustment_amount, 0) AS total_adjustment_amount
FROM claimdetail AS header
LEFT JOIN days ON full_date = billeddate::DATE
LEFT JOIN hospitals ON dim_facility_id = providerid
LEFT JOIN patients ON dim_patient_id = patient_key
LEFT JOIN ${claim_units} AS units ON units.claimid = header.claimid
LEFT JOIN ${claim_remittance} AS payments ON payments.claimid = header.claimid
