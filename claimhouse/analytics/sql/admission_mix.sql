SELECT *, claims / sum(claims) OVER (PARTITION BY admission_type) AS share_of_type
FROM (
    SELECT coalesce(types.number, 0) AS admission_type,
        coalesce(origins.number, 0) AS admission_source,
        count(*) AS claims, coalesce(sum(totalcharges), 0) AS billed
    FROM ${current_claims}
    LEFT JOIN ${readable_numbers} AS types ON types.text = admissiontype
    LEFT JOIN ${readable_numbers} AS origins ON origins.text = admissionsource
    GROUP BY ALL
)
