WITH all_claims AS (FROM claimdetail UNION ALL FROM claimdetail_delta)
SELECT * FROM (WITH claimdetail AS (FROM all_claims) FROM ${dim_provider})
