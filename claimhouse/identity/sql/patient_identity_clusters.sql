WITH RECURSIVE pairs AS (
    SELECT DISTINCT patient_key, uniquepatient_key AS token
    FROM claimdetail
    WHERE patient_key NOT IN ('', 'unknown')
), reachable(patient_key, other) AS (
    SELECT patient_key, patient_key FROM pairs
    UNION
    SELECT reachable.patient_key, far.patient_key
    FROM reachable
    JOIN pairs AS near ON near.patient_key = reachable.other
    JOIN pairs AS far ON far.token = near.token AND far.token NOT IN ('', 'unknown')
)
SELECT patient_key, min(other) AS cluster_key, count(*) AS cluster_size
FROM reachable
GROUP BY patient_key
