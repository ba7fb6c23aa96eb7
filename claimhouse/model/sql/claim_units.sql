SELECT claimid, TRY_CAST(sum(number) AS BIGINT) AS total_units
FROM claimchargedetail
LEFT JOIN ${readable_numbers} ON text = units
GROUP BY claimid
