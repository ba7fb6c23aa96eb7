SELECT source, target, count(*) AS weight
FROM (
    SELECT providerid AS target,
        lag(providerid) OVER (PARTITION BY uniquepatient_key ORDER BY billeddate, claimid) AS source
    FROM ${current_claims}
    WHERE providerid IS NOT NULL AND billeddate IS NOT NULL
        AND uniquepatient_key NOT IN ('', 'unknown')
)
WHERE source != target
GROUP BY ALL
