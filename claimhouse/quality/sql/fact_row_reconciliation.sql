SELECT count(DISTINCT claimid) AS distinct_claims,
    count(*) - count(claimid) AS null_id_rows,
    count(claimid) - count(DISTINCT claimid) AS repeated_rows,
    coalesce(sum(f - 1), 0)::BIGINT AS facility_extra_rows,
    coalesce(sum(f * (p - 1)), 0)::BIGINT AS patient_extra_rows,
    (SELECT count(*) FROM ${fact_claims}) AS fact_rows
FROM (
    SELECT claimid,
        greatest(1, (SELECT count(*) FROM ${dim_facility} WHERE dim_facility_id = providerid)) AS f,
        greatest(1, (SELECT count(*) FROM ${dim_patient} WHERE dim_patient_id = patient_key)) AS p
    FROM claimdetail
)
