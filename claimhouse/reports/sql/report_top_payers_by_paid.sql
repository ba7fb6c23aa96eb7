SELECT payer_name, sum(total_paid_amount) AS total_paid
FROM ${fact_claims}
JOIN ${dim_payer} ON dim_payer_id = payer_id
GROUP BY ALL
ORDER BY total_paid DESC, payer_name
LIMIT 10
