WITH known AS ${dim_date}
SELECT * FROM known
UNION ALL
SELECT * REPLACE (
    (SELECT count(*) FROM known) + row_number() OVER (ORDER BY full_date) AS dim_date_id
)
FROM (WITH claimdetail AS (FROM claimdetail_delta) FROM ${dim_date})
ANTI JOIN known USING (full_date)
