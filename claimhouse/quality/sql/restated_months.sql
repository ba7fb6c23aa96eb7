WITH entries AS (
    SELECT true AS earlier, * FROM ${claim_ledger}
    UNION ALL SELECT false, * FROM ${ledger_after_delivery}
)
SELECT date_trunc('month', billed_date)::DATE AS billed_month,
    count(*) FILTER (earlier) AS claims_before,
    count(*) FILTER (NOT earlier) AS claims_after,
    coalesce(sum(totalcharges) FILTER (earlier), 0) AS billed_before,
    coalesce(sum(totalcharges) FILTER (NOT earlier), 0) AS billed_after,
    coalesce(sum(paid) FILTER (earlier), 0) AS paid_before,
    coalesce(sum(paid) FILTER (NOT earlier), 0) AS paid_after
FROM entries
WHERE billed_date IS NOT NULL
GROUP BY billed_month
HAVING claims_before > 0
    AND (claims_before, billed_before, paid_before) != (claims_after, billed_after, paid_after)
