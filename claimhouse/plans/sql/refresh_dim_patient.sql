WITH known AS ${dim_patient}
SELECT * FROM known
UNION ALL
SELECT * FROM (WITH claimdetail AS (FROM claimdetail_delta) FROM ${dim_patient}) AS incoming
ANTI JOIN known ON known.dim_patient_id IS NOT DISTINCT FROM incoming.dim_patient_id
