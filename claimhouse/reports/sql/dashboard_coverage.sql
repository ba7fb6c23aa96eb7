WITH partnered AS (
    SELECT totalcharges,
        (SELECT count(*) FROM ${dim_date} WHERE dim_date_id = date_id) AS date,
        (SELECT count(*) FROM ${dim_facility} WHERE dim_facility_id = facility_id) AS facility,
        (SELECT count(*) FROM ${dim_patient} WHERE dim_patient_id = patient_id) AS patient,
        (SELECT count(*) FROM ${dim_payer} WHERE dim_payer_id = payer_id) AS payer
    FROM ${fact_claims}
)
SELECT dimension,
    count(*) FILTER (partners = 0) AS dropped_rows,
    coalesce(sum(totalcharges) FILTER (partners = 0), 0) AS dropped_charges,
    count(*) FILTER (partners > 1) AS multiplied_rows,
    coalesce(sum(totalcharges * (partners - 1)) FILTER (partners > 1), 0) AS extra_charges
FROM (VALUES ('date'), ('facility'), ('patient'), ('payer')) AS listed(dimension)
LEFT JOIN (
    FROM partnered UNPIVOT (partners FOR dimension IN (date, facility, patient, payer))
) USING (dimension)
GROUP BY dimension
