WITH charged AS (FROM ${claim_ledger} WHERE providerid IS NOT NULL AND totalcharges > 0)
SELECT DISTINCT ON (asking.claimid)
    asking.claimid, asking.providerid, asking.totalcharges,
    other.claimid AS match_claimid, other.totalcharges AS match_charges, other.paid AS match_paid
FROM (FROM charged WHERE remittances = 0) AS asking
LEFT JOIN (FROM charged WHERE paid > 0) AS other USING (providerid)
ORDER BY abs(other.totalcharges - asking.totalcharges), other.claimid
