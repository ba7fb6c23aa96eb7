WITH waits AS (
    SELECT claimid, eobpayerid, min(modified_at::DATE - billeddate::DATE)::INTEGER AS wait
    FROM ${timed_remittances}
    JOIN ${current_claims} USING (claimid)
    WHERE eobpayerid IS NOT NULL AND paidamount > 0
    GROUP BY ALL
)
SELECT eobpayerid, count(*) AS claims, avg(wait) AS mean_days,
    list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_days,
    list(wait ORDER BY wait)[(count(*) * 9 + 9) // 10] AS p90_days
FROM waits
WHERE wait IS NOT NULL
GROUP BY eobpayerid
