SELECT providerid,
    CASE
        WHEN age <= 30 THEN '0-30'
        WHEN age <= 60 THEN '31-60'
        WHEN age <= 90 THEN '61-90'
        WHEN age <= 180 THEN '91-180'
        ELSE '181+'
    END AS age_band,
    count(*) AS open_claims, sum(owed) AS balance
FROM (
    SELECT providerid, DATE '2023-12-31' - billed_date AS age,
        totalcharges - paid - adjusted AS owed
    FROM ${claim_ledger}
)
WHERE age >= 0 AND owed > 0
GROUP BY ALL
