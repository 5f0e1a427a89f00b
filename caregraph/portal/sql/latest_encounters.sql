SELECT patient, row_number() OVER (PARTITION BY patient ORDER BY start_time DESC NULLS LAST, encounter)::INT AS recency,
       encounter, start_time,
       CASE WHEN organizations.id IS NOT NULL THEN coalesce(upper(org_name), 'UNKNOWN') END AS org_name,
       CASE WHEN providers.id IS NOT NULL THEN coalesce(upper(provider_name), 'UNKNOWN') END AS provider_name
FROM {{registered_encounters}} e
LEFT JOIN organizations ON upper(organizations.id) = e.organization
LEFT JOIN providers ON upper(providers.id) = e.provider
QUALIFY recency <= 3
