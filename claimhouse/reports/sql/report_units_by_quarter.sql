SELECT quarter, sum(total_units)::BIGINT AS total_units
FROM ${fact_claims}
JOIN ${dim_date} ON dim_date_id = date_id AND year = 2022
GROUP BY ALL
ORDER BY quarter
