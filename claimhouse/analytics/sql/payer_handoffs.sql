SELECT from_payer, eobpayerid AS to_payer, count(*) AS handoffs,
    count(DISTINCT claimid) AS claims, coalesce(sum(paidamount), 0) AS paid
FROM (
    SELECT *, lag(eobpayerid) OVER (
        PARTITION BY claimid ORDER BY modified_at, eobpayerid, paidamount NULLS LAST
    ) AS from_payer
    FROM ${timed_remittances}
    WHERE claimid IS NOT NULL AND eobpayerid IS NOT NULL AND modified_at IS NOT NULL
)
WHERE from_payer != eobpayerid
GROUP BY ALL
