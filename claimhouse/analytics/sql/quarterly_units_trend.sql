WITH quarters AS (
    SELECT region, date_trunc('quarter', billed_date) AS start, count(*) AS claims,
        coalesce(sum(total_units), 0)::BIGINT AS units
    FROM ${claim_ledger}
    WHERE billed_date IS NOT NULL
    GROUP BY ALL
)
SELECT this.region, year(this.start)::INTEGER AS year, quarter(this.start)::INTEGER AS quarter,
    this.claims, this.units,
    quarter_ago.units AS previous_quarter_units, year_ago.units AS previous_year_units
FROM quarters AS this
LEFT JOIN quarters AS quarter_ago
    ON quarter_ago.region = this.region AND quarter_ago.start = this.start - INTERVAL 3 MONTH
LEFT JOIN quarters AS year_ago
    ON year_ago.region = this.region AND year_ago.start = this.start - INTERVAL 1 YEAR
