SELECT *, sum(paid) OVER (PARTITION BY billed_month ORDER BY lag_months) AS cumulative_paid
FROM (
    SELECT date_trunc('month', billeddate)::DATE AS billed_month,
        date_diff('month', billeddate, modified_at)::INTEGER AS lag_months,
        coalesce(sum(paidamount), 0) AS paid
    FROM ${timed_remittances}
    JOIN ${current_claims} USING (claimid)
    WHERE modified_at IS NOT NULL AND billeddate IS NOT NULL
    GROUP BY ALL
)
