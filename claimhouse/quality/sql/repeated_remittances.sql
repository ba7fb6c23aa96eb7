SELECT *, count(*) AS copies, coalesce(sum(paidamount) - max(paidamount), 0) AS excess_paid
FROM eobdetail
GROUP BY ALL
HAVING copies > 1
