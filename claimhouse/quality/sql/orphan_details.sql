SELECT table_name, claimid, count(*) AS row_count, sum(amount)::DECIMAL(28, 2) AS amount
FROM (
    SELECT 'claimchargedetail' AS table_name, claimid, charges AS amount FROM claimchargedetail
    UNION ALL SELECT 'eobdetail', claimid, paidamount FROM eobdetail
) AS detail
WHERE NOT EXISTS (FROM claimdetail WHERE claimdetail.claimid = detail.claimid)
GROUP BY ALL
