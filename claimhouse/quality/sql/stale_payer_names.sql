SELECT dim_payer_id, payer_name, latest_dated_name, latest_time
FROM ${dim_payer}
JOIN (
    SELECT DISTINCT ON (eobpayerid)
        eobpayerid, coalesce(eobpayername, 'unknown') AS latest_dated_name,
        modified_at AS latest_time
    FROM ${timed_remittances}
    WHERE modified_at IS NOT NULL
    ORDER BY latest_time DESC, latest_dated_name DESC
) ON eobpayerid = dim_payer_id
WHERE payer_name != latest_dated_name
