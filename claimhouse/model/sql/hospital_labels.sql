-- The type and region on each provider's smallest facility row.
SELECT DISTINCT ON (dim_facility_id) dim_facility_id AS providerid, hospitaltype, region
FROM ${dim_facility}
ORDER BY bedsize, hospitaltype, teachingstatus, region
