SELECT modified_at::DATE AS paid_day, eobpayerid, count(*) AS remittances,
    coalesce(sum(paidamount), 0)::DECIMAL(28, 2) AS paid,
    coalesce(sum(totaladjustmentamount), 0)::DECIMAL(28, 2) AS adjusted
FROM ${timed_remittances}
GROUP BY ALL
