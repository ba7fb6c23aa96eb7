SELECT claimid,
    lag(claimid) OVER same_bill AS previous_claimid,
    (billeddate::DATE - lag(billeddate::DATE) OVER same_bill)::INTEGER AS days_apart,
    totalcharges
FROM ${current_claims}
WHERE providerid IS NOT NULL AND billeddate IS NOT NULL AND totalcharges > 0
    AND patient_key NOT IN ('', 'unknown')
WINDOW same_bill AS (
    PARTITION BY providerid, patient_key, totalcharges ORDER BY billeddate, claimid
)
QUALIFY days_apart <= 7
