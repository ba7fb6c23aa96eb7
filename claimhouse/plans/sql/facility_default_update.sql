SELECT unnest(['bedsize', 'hospitaltype', 'teachingstatus', 'region', 'geographicclassification'])
        AS column_name,
    unnest([
        count(*) - count(bedsize),
        count(*) - count(hospitaltype),
        count(*) - count(teachingstatus),
        count(*) - count(region),
        count(*) - count(geographicclassification)
    ]) AS rows_updated,
    unnest([
        count(*) - count(nullif(bedsize, 0)),
        count(*) - count(nullif(hospitaltype, 'unknown')),
        count(*) - count(nullif(teachingstatus, 'unknown')),
        count(*) - count(nullif(region, 'unknown')),
        count(*) - count(nullif(geographicclassification, 'unknown'))
    ]) AS rows_with_default,
    count(*) AS table_rows
FROM (SELECT DISTINCT * FROM facilitydetail)
