SELECT DISTINCT ON (eobpayerid)
    eobpayerid AS dim_payer_id, coalesce(eobpayername, 'unknown') AS payer_name
FROM ${timed_remittances}
WHERE eobpayerid IS NOT NULL
ORDER BY modified_at DESC NULLS FIRST, payer_name DESC
