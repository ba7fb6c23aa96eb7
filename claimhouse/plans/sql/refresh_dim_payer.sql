WITH all_remittances AS (FROM eobdetail UNION ALL FROM eobdetail_delta)
SELECT * FROM (WITH eobdetail AS (FROM all_remittances) FROM ${dim_payer})
