WITH places AS {{party_places}},
homes AS (SELECT DISTINCT city, county, state FROM places WHERE dataset = 'patients'),
by_county AS (
    SELECT homes.city, string_agg(DISTINCT county, '|' ORDER BY county) AS counties,
           string_agg(DISTINCT further.state, '|' ORDER BY further.state) AS states
    FROM homes JOIN homes further USING (county) GROUP BY homes.city
),
by_city AS (SELECT city, string_agg(DISTINCT state, '|' ORDER BY state) AS states FROM places GROUP BY city),
practices AS (SELECT upper(id) AS id, coalesce(upper(org_name), 'UNKNOWN') AS org_name FROM organizations)
SELECT e.id AS encounter, e.patient, encounterclass, encounter_code AS code, diagnosis_code AS reasoncode, race,
       ethnicity,
       person.address AS patient_address, person.city AS patient_city,
       by_county.counties AS patient_counties, by_county.states AS patient_states,
       provider_name, clinician.city AS provider_city, coalesce(clinician_city.states, '') AS provider_states,
       employer.org_name AS provider_org_name, site.org_name,
       payer_name, insurer.city AS payer_city, coalesce(insurer_city.states, '') AS payer_states
FROM {{load_encounters}} e
JOIN {{load_patients}} person ON person.id = e.patient
JOIN by_county ON by_county.city = person.city
LEFT JOIN {{load_providers}} clinician ON clinician.id = e.provider
LEFT JOIN by_city clinician_city ON clinician_city.city = clinician.city
LEFT JOIN practices employer ON employer.id = clinician.organization
LEFT JOIN practices site ON site.id = e.organization
LEFT JOIN {{load_payers}} insurer ON insurer.id = e.payer
LEFT JOIN by_city insurer_city ON insurer_city.city = insurer.city
