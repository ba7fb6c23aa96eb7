SELECT providerid AS dim_facility_id,
    coalesce(bedsize, 0) AS bedsize,
    coalesce(hospitaltype, 'unknown') AS hospitaltype,
    coalesce(teachingstatus, 'unknown') AS teachingstatus,
    coalesce(region, 'unknown') AS region,
    coalesce(geographicclassification, 'unknown') AS geographicclassification,
    facilityzip
FROM (SELECT DISTINCT * FROM facilitydetail)
