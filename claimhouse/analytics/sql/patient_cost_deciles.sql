WITH people AS (
    SELECT sum(totalcharges)::DECIMAL(28, 2) AS spent
    FROM ${current_claims}
    WHERE totalcharges > 0 AND uniquepatient_key NOT IN ('', 'unknown')
    GROUP BY uniquepatient_key
)
SELECT decile::INTEGER AS decile, count(*) AS patients, min(spent) AS min_cost,
    max(spent) AS max_cost, sum(spent) AS billed,
    sum(spent)::DOUBLE / (SELECT sum(spent) FROM people) AS billed_share
FROM (
    SELECT spent,
        10 * (row_number() OVER (ORDER BY spent DESC) - 1) // count(*) OVER () + 1 AS decile
    FROM people
)
GROUP BY decile
