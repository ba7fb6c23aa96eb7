WITH RECURSIVE pairs AS (
    SELECT DISTINCT eobpayerid, eobpayername AS name FROM eobdetail WHERE eobpayerid IS NOT NULL
), reachable(eobpayerid, other) AS (
    SELECT eobpayerid, eobpayerid FROM pairs
    UNION
    SELECT reachable.eobpayerid, far.eobpayerid
    FROM reachable
    JOIN pairs AS near ON near.eobpayerid = reachable.other
    JOIN pairs AS far ON far.name = near.name AND far.name NOT IN ('', 'unknown')
)
SELECT eobpayerid, min(other) AS family_id, count(*) AS family_size,
    coalesce(sum(paid), 0) AS family_paid
FROM reachable
JOIN (SELECT eobpayerid AS other, sum(paidamount) AS paid FROM eobdetail GROUP BY ALL) USING (other)
GROUP BY eobpayerid
