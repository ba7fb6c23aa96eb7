SELECT region,
    (row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, payer_id))::INTEGER
        AS payer_rank,
    payer_id, count(*) AS claims,
    count(*) / sum(count(*)) OVER (PARTITION BY region) AS claim_share
FROM ${claim_ledger}
WHERE region != 'unknown' AND payer_id != 'unknown'
GROUP BY region, payer_id
QUALIFY payer_rank <= 5
