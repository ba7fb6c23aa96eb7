WITH visits AS (
    SELECT uniquepatient_key, billeddate::DATE AS day, providerid, totalcharges,
        coalesce(day - lag(day) OVER (PARTITION BY uniquepatient_key ORDER BY day) > 30, true)
            AS starts
    FROM ${current_claims}
    WHERE billeddate IS NOT NULL AND uniquepatient_key NOT IN ('', 'unknown')
)
SELECT uniquepatient_key, episode::INTEGER AS episode, min(day) AS first_day, max(day) AS last_day,
    count(*) AS claims, count(DISTINCT providerid) AS providers,
    coalesce(sum(totalcharges), 0) AS billed
FROM (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY uniquepatient_key ORDER BY day) AS episode
    FROM visits
)
GROUP BY ALL
