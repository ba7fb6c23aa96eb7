SELECT claimid, providerid, billeddate::DATE AS billed_date, importdate, first_answered,
    CASE
        WHEN billed_date > importdate THEN 'billed_after_import'
        WHEN billed_date + 730 < importdate THEN 'billed_long_before_import'
        WHEN billed_date > first_answered THEN 'answered_before_billing'
    END AS finding
FROM ${current_claims}
LEFT JOIN (
    SELECT claimid, min(modified_at)::DATE AS first_answered FROM ${timed_remittances} GROUP BY ALL
) USING (claimid)
WHERE finding IS NOT NULL
