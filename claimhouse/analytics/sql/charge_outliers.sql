WITH charged AS (
    SELECT claimid, providerid, totalcharges FROM ${current_claims} WHERE totalcharges > 0
)
SELECT claimid, providerid, totalcharges, q1, q3
FROM charged
JOIN (
    SELECT providerid,
        list(totalcharges ORDER BY totalcharges)[(count(*) + 3) // 4] AS q1,
        list(totalcharges ORDER BY totalcharges)[(count(*) * 3 + 3) // 4] AS q3
    FROM charged
    GROUP BY providerid
) USING (providerid)
WHERE totalcharges > q3 + 3 * (q3 - q1)::DECIMAL(28, 2)
