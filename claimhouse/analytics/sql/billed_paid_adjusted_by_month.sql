SELECT *, billed - paid - adjusted AS unsettled, paid::DOUBLE / nullif(billed, 0) AS paid_ratio
FROM (
    SELECT date_trunc('month', billed_date)::DATE AS billed_month, count(*) AS claims,
        coalesce(sum(totalcharges), 0) AS billed, coalesce(sum(estamtdue), 0) AS expected,
        sum(paid) AS paid, sum(adjusted) AS adjusted
    FROM ${claim_ledger}
    GROUP BY ALL
)
