WITH answers AS (
    FROM ${timed_remittances}
    WHERE claimid IS NOT NULL AND eobpayerid IS NOT NULL AND modified_at IS NOT NULL
), first_decisions AS (
    SELECT DISTINCT ON (claimid, eobpayerid) *
    FROM answers
    WHERE paidamount >= 0
    ORDER BY modified_at, paidamount DESC
), refusals AS (
    SELECT claimid, eobpayerid, sum(answers.paidamount) AS paid,
        min(answers.modified_at::DATE - refusal.modified_at::DATE)
            FILTER (answers.paidamount > 0) AS waited
    FROM first_decisions AS refusal
    JOIN answers USING (claimid, eobpayerid)
    WHERE refusal.paidamount = 0
    GROUP BY ALL
)
SELECT eobpayerid, count(*) AS refused_claims, count(*) FILTER (paid > 0) AS recovered_claims,
    coalesce(sum(paid) FILTER (paid > 0), 0) AS recovered,
    avg(waited) FILTER (paid > 0) AS mean_days_to_recover
FROM refusals
GROUP BY eobpayerid
