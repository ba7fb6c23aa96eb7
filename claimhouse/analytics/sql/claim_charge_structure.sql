SELECT claimid, count(*) AS line_count, sum(charges)::DECIMAL(28, 2) AS line_total,
    max(charges) AS largest_line,
    list(charges ORDER BY charges)[(count(*) + 1) // 2] AS median_line,
    min(place) FILTER (covered * 10 >= whole * 8) AS lines_for_80_percent
FROM (
    SELECT claimid, charges, count(*) OVER largest_first AS place,
        sum(charges) OVER largest_first AS covered,
        sum(charges) OVER (PARTITION BY claimid) AS whole
    FROM claimchargedetail
    WHERE claimid IS NOT NULL AND charges > 0
    WINDOW largest_first AS (PARTITION BY claimid ORDER BY charges DESC ROWS UNBOUNDED PRECEDING)
)
GROUP BY claimid
