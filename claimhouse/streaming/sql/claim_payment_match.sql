SELECT bill.claimid, billed_date, count(modified_at) AS remittances,
    coalesce(sum(paidamount), 0)::DECIMAL(28, 2) AS paid,
    min(modified_at::DATE - billed_date)::INTEGER AS first_days
FROM (
    SELECT DISTINCT claimid, billeddate::DATE AS billed_date
    FROM claimdetail
    WHERE claimid IS NOT NULL AND billeddate IS NOT NULL
) AS bill
LEFT JOIN ${timed_remittances} AS answer
    ON answer.claimid = bill.claimid AND modified_at::DATE BETWEEN billed_date AND billed_date + 90
GROUP BY ALL
