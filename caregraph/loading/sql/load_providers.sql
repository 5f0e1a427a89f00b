SELECT place.id, coalesce(upper(provider_name), 'UNKNOWN') AS provider_name,
       coalesce(upper(speciality), 'UNKNOWN') AS speciality,
       coalesce(encounter_count, -999) AS encounter_count, coalesce(procedure_count, -999) AS procedure_count,
       CASE gender WHEN 'F' THEN 'FEMALE' WHEN 'M' THEN 'MALE' ELSE 'OTHER' END AS gender,
       place.address, place.zipcode, place.city, place.state, upper(organizations.id) AS organization
FROM providers
JOIN {{party_places}} place ON place.dataset = 'providers' AND place.id = upper(providers.id)
LEFT JOIN organizations ON upper(organizations.id) = upper(providers.organization)
