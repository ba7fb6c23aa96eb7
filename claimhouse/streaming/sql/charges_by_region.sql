SELECT region, count(*) AS claims, coalesce(sum(totalcharges), 0)::DECIMAL(28, 2) AS total_charges
FROM ${claim_ledger}
WHERE region != 'unknown'
GROUP BY region
