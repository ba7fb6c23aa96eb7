SELECT row_number() OVER (ORDER BY full_date) AS dim_date_id,
    full_date,
    day(full_date)::INTEGER AS day,
    (isodow(full_date) % 7)::INTEGER AS weekday,
    dayname(full_date) AS weekday_name,
    month(full_date)::INTEGER AS month,
    monthname(full_date) AS month_name,
    year(full_date)::INTEGER AS year,
    weekofyear(full_date)::INTEGER AS week,
    quarter(full_date)::INTEGER AS quarter
FROM (SELECT billeddate::DATE AS full_date FROM claimdetail GROUP BY ALL)
WHERE full_date IS NOT NULL
