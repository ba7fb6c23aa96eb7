WITH bills AS (SELECT * FROM ${current_claims} WHERE billeddate IS NOT NULL),
bookings AS (
    SELECT providerid, date_trunc('month', billeddate)::DATE AS book_month,
        totalcharges AS billed, 0 AS paid, 0 AS adjusted
    FROM bills
    UNION ALL
    SELECT providerid, date_trunc('month', coalesce(modified_at, billeddate))::DATE,
        0, paidamount, totaladjustmentamount
    FROM ${timed_remittances} JOIN bills USING (claimid)
),
quiet_months AS (
    SELECT providerid,
        unnest(generate_series(min(book_month), max(book_month), INTERVAL 1 MONTH))::DATE, 0, 0, 0
    FROM bookings
    GROUP BY providerid
),
months AS (
    SELECT providerid, book_month, sum(billed) AS billed, sum(paid) AS paid, sum(adjusted) AS adjusted
    FROM (FROM bookings UNION ALL FROM quiet_months)
    GROUP BY ALL
)
SELECT providerid, book_month,
    coalesce(sum(billed - paid - adjusted) OVER (books ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW), 0)
        AS opening_balance,
    billed, paid, adjusted,
    sum(billed - paid - adjusted) OVER books AS closing_balance
FROM months
WINDOW books AS (PARTITION BY providerid ORDER BY book_month)
