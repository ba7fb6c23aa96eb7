SELECT patient_key AS dim_patient_id,
    coalesce(uniquepatient_key, 'unknown') AS unique_patient_key,
    coalesce(types.number, 0) AS admission_type,
    coalesce(origins.number, 0) AS admission_source
FROM claimdetail
LEFT JOIN ${readable_numbers} AS types ON types.text = admissiontype
LEFT JOIN ${readable_numbers} AS origins ON origins.text = admissionsource
GROUP BY ALL
