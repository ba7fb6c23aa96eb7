SELECT number AS attending_npi, count(*) AS header_rows
FROM claimdetail
JOIN ${readable_numbers} ON text = attendingphysiciannpi AND number != 0
GROUP BY number
QUALIFY header_rows * 1000 >= sum(count(*)) OVER ()
