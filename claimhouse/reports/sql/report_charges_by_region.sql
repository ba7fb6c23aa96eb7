SELECT region, sum(totalcharges)::DECIMAL(28, 2) AS total_charges
FROM ${fact_claims}
JOIN ${dim_facility} ON dim_facility_id = facility_id AND region != 'unknown'
GROUP BY ALL
ORDER BY total_charges DESC NULLS FIRST, region
