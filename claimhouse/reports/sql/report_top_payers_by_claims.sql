SELECT payer_name AS payer, count(*) AS num_claims
FROM ${fact_claims}
JOIN ${dim_payer} ON dim_payer_id = payer_id
GROUP BY ALL
ORDER BY num_claims DESC, payer
LIMIT 5
