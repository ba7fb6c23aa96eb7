SELECT importdate, count(*) AS header_rows,
    count(*) - count(claimid) AS missing_claimid,
    count(*) - count(providerid) AS missing_provider,
    count(*) - count(patient_key) AS missing_patient,
    count(*) - count(billeddate) AS missing_date,
    count(*) FILTER (importdate - billeddate::DATE > 30) AS late_rows
FROM claimdetail
GROUP BY importdate
