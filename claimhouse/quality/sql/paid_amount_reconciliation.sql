WITH fact AS ${fact_with_claim_ids}, repeats AS (
    SELECT total_paid_amount FROM fact QUALIFY row_number() OVER (PARTITION BY claimid) > 1
)
SELECT coalesce(sum(paidamount), 0) AS source_paid,
    coalesce(sum(paidamount) FILTER (claimid IS NULL), 0) AS without_claimid,
    coalesce(sum(paidamount) FILTER (claimid IS NOT NULL AND versions IS NULL), 0)
        AS without_header,
    (SELECT coalesce(sum(total_paid_amount), 0) FROM repeats) AS counted_again,
    (SELECT coalesce(sum(total_paid_amount), 0) FROM fact) AS fact_paid
FROM eobdetail
LEFT JOIN ${current_claims} USING (claimid)
