SELECT claimid, totalcharges, line_count, line_total,
    (totalcharges - line_total)::DECIMAL(38, 2) AS difference,
    CASE
        WHEN line_count = 0 THEN 'no_lines'
        WHEN difference IS NULL THEN 'missing_amount'
        ELSE 'mismatch'
    END AS finding
FROM (
    SELECT claimid, totalcharges, count(line.claimid) AS line_count,
        sum(charges)::DECIMAL(28, 2) AS line_total
    FROM ${current_claims}
    LEFT JOIN claimchargedetail AS line USING (claimid)
    GROUP BY ALL
)
WHERE difference IS DISTINCT FROM 0
