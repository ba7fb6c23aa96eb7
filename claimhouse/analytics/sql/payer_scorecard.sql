SELECT payer_id, coalesce(payer_name, 'unknown') AS payer_name, count(*) AS claims,
    coalesce(sum(totalcharges), 0) AS billed, sum(paid) AS paid, sum(adjusted) AS adjusted,
    sum(paid)::DOUBLE / nullif(sum(totalcharges), 0) AS paid_ratio,
    count(*) FILTER (paid <= 0) AS unpaid_claims,
    count(*) FILTER (paid > 0 AND paid < estamtdue) AS underpaid_claims
FROM ${claim_ledger}
LEFT JOIN ${dim_payer} ON dim_payer_id = payer_id
WHERE remittances > 0
GROUP BY ALL
