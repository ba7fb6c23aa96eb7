WITH billed AS (
    SELECT billeddate::DATE AS day, patient_key FROM ${current_claims} WHERE billeddate IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS billed_date
    FROM billed
)
SELECT billed_date,
    count(*) FILTER (day = billed_date) AS claims,
    count(day) AS claims_28d,
    count(DISTINCT patient_key) FILTER (patient_key NOT IN ('', 'unknown')) AS patients_28d
FROM calendar
LEFT JOIN billed ON day BETWEEN billed_date - 27 AND billed_date
GROUP BY billed_date
