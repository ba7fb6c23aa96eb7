SELECT providerid, attribute, count(*) AS versions,
    CASE
        WHEN min(upper(trim(cell))) != max(upper(trim(cell))) THEN 'contradiction'
        WHEN min(cell) != max(cell) THEN 'formatting'
        ELSE 'gap'
    END AS kind
FROM (
    SELECT DISTINCT *
    FROM (SELECT * REPLACE (bedsize::VARCHAR AS bedsize) FROM facilitydetail)
        UNPIVOT INCLUDE NULLS (cell FOR attribute IN (COLUMNS(* EXCLUDE (providerid))))
)
WHERE providerid IS NOT NULL
GROUP BY ALL
HAVING versions > 1
