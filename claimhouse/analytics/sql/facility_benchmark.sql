WITH hospitals AS (
    SELECT providerid, hospitaltype, region, count(*) AS claims, sum(totalcharges) AS charges
    FROM ${claim_ledger}
    WHERE providerid IS NOT NULL AND totalcharges > 0
    GROUP BY ALL
)
SELECT *, mean_charge / peer_mean_charge AS charge_index
FROM (
    SELECT providerid, hospitaltype, region, claims, charges::DOUBLE / claims AS mean_charge,
        (
            SELECT sum(charges)::DOUBLE / sum(claims)
            FROM hospitals AS peer
            WHERE peer.hospitaltype = own.hospitaltype AND peer.region = own.region
                AND peer.providerid != own.providerid
        ) AS peer_mean_charge
    FROM hospitals AS own
)
