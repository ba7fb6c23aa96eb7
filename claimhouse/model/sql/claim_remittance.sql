SELECT claimid, eobpayerid,
    CAST(sum(paidamount) OVER claim AS DECIMAL(28, 2)) AS total_paid_amount,
    CAST(sum(totaladjustmentamount) OVER claim AS DECIMAL(28, 2)) AS total_adjustment_amount
FROM ${timed_remittances}
WINDOW claim AS (PARTITION BY claimid)
QUALIFY row_number() OVER (
    PARTITION BY claimid ORDER BY modified_at DESC NULLS FIRST, eobpayerid DESC NULLS LAST
) = 1
