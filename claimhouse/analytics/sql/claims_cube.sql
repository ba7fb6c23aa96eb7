SELECT grouping(billed_year, region, payer_id)::INTEGER AS rolled_up, billed_year, region, payer_id,
    count(*) AS claims, coalesce(sum(total_units), 0)::BIGINT AS units,
    coalesce(sum(totalcharges), 0) AS billed, sum(paid) AS paid, sum(adjusted) AS adjusted
FROM (SELECT *, year(billed_date)::INTEGER AS billed_year FROM ${claim_ledger})
GROUP BY CUBE (billed_year, region, payer_id)
HAVING claims > 0
