WITH known AS ${dim_facility}
SELECT * FROM known
UNION ALL
SELECT * FROM (WITH facilitydetail AS (FROM facilitydetail_delta) FROM ${dim_facility}) AS incoming
ANTI JOIN known ON known.dim_facility_id IS NOT DISTINCT FROM incoming.dim_facility_id
