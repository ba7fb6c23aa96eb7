-- Every text of a leniently read number column that is readable, with its whole value.
SELECT text, number
FROM (
    SELECT text, TRY_CAST(TRY_CAST(trim(text, ' ') AS DECIMAL(38, 0)) AS BIGINT) AS number
    FROM (
        SELECT attendingphysiciannpi AS text FROM claimdetail
        UNION SELECT renderingprovidernpi FROM claimdetail
        UNION SELECT admissiontype FROM claimdetail
        UNION SELECT admissionsource FROM claimdetail
        UNION SELECT units FROM claimchargedetail
    )
    WHERE regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
)
WHERE number IS NOT NULL
