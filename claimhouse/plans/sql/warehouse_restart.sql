SELECT year(billed_date)::INTEGER AS billed_year, count(*) AS fact_rows,
    min(fact_claim_id) AS first_id, max(fact_claim_id) AS last_id,
    sum(totalcharges)::DECIMAL(28, 2) AS total_charges, sum(total_units)::BIGINT AS total_units,
    sum(total_paid_amount) AS total_paid
FROM ${fact_claims}
GROUP BY ALL
