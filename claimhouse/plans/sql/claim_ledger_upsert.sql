WITH earlier AS (SELECT * EXCLUDE (hospitaltype, region) FROM ${claim_ledger}),
    later AS (SELECT * EXCLUDE (hospitaltype, region) FROM ${ledger_after_delivery})
SELECT *, 'unchanged' AS change_type FROM (FROM later INTERSECT FROM earlier)
UNION ALL
SELECT *, if(claimid IN (SELECT claimid FROM earlier), 'updated', 'inserted')
FROM (FROM later EXCEPT FROM earlier)
