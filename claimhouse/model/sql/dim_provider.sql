SELECT DISTINCT ON (providerid)
    providerid AS dim_provider_id,
    coalesce(attending.number, 0) AS attending_npi,
    coalesce(rendering.number, 0) AS rendering_npi,
    coalesce(attendingphysiciantaxonomy, 'unknown') AS provider_taxonomy
FROM claimdetail
LEFT JOIN ${readable_numbers} AS attending ON attending.text = attendingphysiciannpi
LEFT JOIN ${readable_numbers} AS rendering ON rendering.text = renderingprovidernpi
WHERE providerid IS NOT NULL
ORDER BY importdate DESC NULLS FIRST, billeddate DESC NULLS FIRST,
    attending_npi DESC, rendering_npi DESC, provider_taxonomy DESC
