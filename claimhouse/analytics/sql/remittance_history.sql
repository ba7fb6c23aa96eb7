SELECT claimid,
    row_number() OVER (
        PARTITION BY claimid
        ORDER BY modified_at DESC NULLS FIRST, eobpayerid DESC NULLS LAST,
            paidamount DESC NULLS LAST
    ) AS recency_rank,
    eobpayerid, modified_at, paidamount,
    CAST(sum(paidamount) OVER claim AS DECIMAL(28, 2)) AS claim_paid,
    CAST(sum(totaladjustmentamount) OVER claim AS DECIMAL(28, 2)) AS claim_adjustment
FROM ${timed_remittances}
WINDOW claim AS (PARTITION BY claimid)
