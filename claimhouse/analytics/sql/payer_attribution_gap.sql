SELECT own.eobpayerid, own_paid,
    coalesce(sum(total_paid_amount), 0) AS credited_paid,
    count(claimid) AS credited_claims,
    credited_paid - own_paid AS gap
FROM (
    SELECT eobpayerid, coalesce(sum(paidamount), 0) AS own_paid
    FROM eobdetail WHERE claimid IS NOT NULL GROUP BY eobpayerid
) AS own
LEFT JOIN (FROM ${claim_remittance} WHERE claimid IS NOT NULL) AS credited
    ON credited.eobpayerid IS NOT DISTINCT FROM own.eobpayerid
GROUP BY own.eobpayerid, own_paid
