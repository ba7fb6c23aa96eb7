SELECT table_name, count(*) AS row_count, count(DISTINCT claimid) AS claims,
    count(DISTINCT claimid) FILTER (claimid IN (SELECT claimid FROM claimdetail))
        AS claims_with_header
FROM (
    SELECT 'claimdetail' AS table_name, claimid FROM claimdetail
    UNION ALL SELECT 'claimchargedetail', claimid FROM claimchargedetail
    UNION ALL SELECT 'eobdetail', claimid FROM eobdetail
)
GROUP BY table_name
