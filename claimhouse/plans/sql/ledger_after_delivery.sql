WITH all_claims AS (FROM claimdetail UNION ALL FROM claimdetail_delta),
    all_lines AS (FROM claimchargedetail UNION ALL FROM claimchargedetail_delta),
    all_remittances AS (FROM eobdetail UNION ALL FROM eobdetail_delta)
SELECT *
FROM (
    WITH claimdetail AS (FROM all_claims),
        claimchargedetail AS (FROM all_lines),
        eobdetail AS (FROM all_remittances)
    FROM ${claim_ledger}
)
