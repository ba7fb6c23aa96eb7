SELECT providerid,
    (row_number() OVER (PARTITION BY providerid ORDER BY totalcharges DESC, claimid))::INTEGER
        AS charge_rank,
    claimid, totalcharges, paid
FROM ${claim_ledger}
WHERE providerid IS NOT NULL AND totalcharges IS NOT NULL
QUALIFY charge_rank <= 10
