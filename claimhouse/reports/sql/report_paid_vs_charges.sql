SELECT totalcharges, total_paid_amount
FROM ${fact_claims}
WHERE totalcharges > 0 AND total_paid_amount > 0
