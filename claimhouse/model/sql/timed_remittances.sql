-- Every remittance with its time, null where the text is unreadable.
SELECT *,
    CASE WHEN regexp_full_match(
            lastmodifieddate,
            ' *\d{4}-\d\d-\d\d'
            || '([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)? *'
        ) AND NOT starts_with(trim(lastmodifieddate), '0000')
    THEN TRY_CAST(regexp_extract(lastmodifieddate, '[\d-]{10}([ T][\d:.]+)?') AS TIMESTAMP)
    END AS modified_at
FROM eobdetail
