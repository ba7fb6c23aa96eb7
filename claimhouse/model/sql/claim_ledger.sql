SELECT claimid, providerid, billeddate::DATE AS billed_date, totalcharges, estamtdue, total_units,
    coalesce(remittances, 0) AS remittances,
    coalesce(eobpayerid, 'unknown') AS payer_id,
    coalesce(total_paid_amount, 0) AS paid,
    coalesce(total_adjustment_amount, 0) AS adjusted,
    coalesce(hospitaltype, 'unknown') AS hospitaltype,
    coalesce(region, 'unknown') AS region
FROM ${current_claims}
LEFT JOIN ${claim_units} USING (claimid)
LEFT JOIN ${claim_remittance} USING (claimid)
LEFT JOIN (SELECT claimid, count(*) AS remittances FROM eobdetail GROUP BY claimid) USING (claimid)
LEFT JOIN ${hospital_labels} USING (providerid)
