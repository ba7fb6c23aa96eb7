SELECT table_name, column_name, raw_value, count(*) AS row_count
FROM (
    SELECT *
    FROM (
        SELECT 'claimdetail' AS table_name, column_name, raw_value
        FROM claimdetail UNPIVOT (raw_value FOR column_name IN (
            attendingphysiciannpi, renderingprovidernpi, admissiontype, admissionsource
        ))
        UNION ALL SELECT 'claimchargedetail', 'units', units FROM claimchargedetail
    )
    ANTI JOIN ${readable_numbers} ON text = raw_value
    UNION ALL
    SELECT 'eobdetail', 'lastmodifieddate', lastmodifieddate
    FROM ${timed_remittances}
    WHERE modified_at IS NULL
)
WHERE raw_value IS NOT NULL
GROUP BY ALL
