WITH listed AS (
    SELECT 'claimdetail' AS table_name, row_number() OVER () AS ordinal, *
    FROM (DESCRIBE claimdetail)
    UNION ALL SELECT 'claimchargedetail', row_number() OVER (), * FROM (DESCRIBE claimchargedetail)
    UNION ALL SELECT 'eobdetail', row_number() OVER (), * FROM (DESCRIBE eobdetail)
    UNION ALL SELECT 'facilitydetail', row_number() OVER (), * FROM (DESCRIBE facilitydetail)
), cells AS (
    SELECT 'claimdetail' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM claimdetail)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'claimchargedetail', * FROM (SELECT COLUMNS(*)::VARCHAR FROM claimchargedetail)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'eobdetail', * FROM (SELECT COLUMNS(*)::VARCHAR FROM eobdetail)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'facilitydetail', * FROM (SELECT COLUMNS(*)::VARCHAR FROM facilitydetail)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, ordinal::INTEGER AS ordinal,
    CASE column_type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(column_type)
    END AS data_type,
    count(cells.column_name) AS row_count,
    count(cells.column_name) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count
FROM listed
LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
