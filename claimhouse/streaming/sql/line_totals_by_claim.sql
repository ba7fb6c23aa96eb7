SELECT claimid, count(*) AS line_count, count(units) AS lines_with_units,
    sum(charges)::DECIMAL(28, 2) AS line_total
FROM claimchargedetail
GROUP BY claimid
