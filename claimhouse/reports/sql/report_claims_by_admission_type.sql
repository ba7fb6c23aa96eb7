SELECT admission_type, count(*) AS num_claims
FROM ${fact_claims}
JOIN ${dim_patient} ON dim_patient_id = patient_id
GROUP BY ALL
ORDER BY num_claims DESC, admission_type
