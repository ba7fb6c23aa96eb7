SELECT *, count(*) OVER (PARTITION BY claimid) AS versions
FROM claimdetail
WHERE claimid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY claimid
    ORDER BY importdate DESC NULLS FIRST, billeddate DESC NULLS FIRST, providerid DESC,
        patient_key DESC, uniquepatient_key DESC, totalcharges DESC, estamtdue DESC,
        attendingphysiciannpi DESC, renderingprovidernpi DESC, attendingphysiciantaxonomy DESC,
        admissiontype DESC, admissionsource DESC
) = 1
