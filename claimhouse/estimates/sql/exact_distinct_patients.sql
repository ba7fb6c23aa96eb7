SELECT region, billed_year, count(DISTINCT uniquepatient_key) AS patients
FROM (
    SELECT coalesce(region, 'unknown') AS region, year(billeddate)::INTEGER AS billed_year,
        uniquepatient_key
    FROM claimdetail
    LEFT JOIN ${hospital_labels} USING (providerid)
    WHERE billeddate IS NOT NULL AND uniquepatient_key NOT IN ('', 'unknown')
)
GROUP BY CUBE (region, billed_year)
HAVING patients > 0
