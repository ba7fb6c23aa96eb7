WITH bands AS (
    SELECT band::INTEGER AS band, pow(2, band)::DECIMAL(38, 8) AS low FROM range(-7, 62) AS t(band)
)
SELECT x.band AS charge_band, y.band AS paid_band, count(*) AS points,
    sum(totalcharges) AS billed, sum(total_paid_amount) AS paid
FROM ${report_paid_vs_charges}
JOIN bands AS x ON totalcharges >= x.low AND totalcharges < x.low + x.low
JOIN bands AS y ON total_paid_amount >= y.low AND total_paid_amount < y.low + y.low
GROUP BY ALL
