SELECT eobpayerid, count(*) AS remittances, count(DISTINCT claimid) AS claims,
    count(DISTINCT eobpayername) AS spellings
FROM eobdetail
GROUP BY eobpayerid
