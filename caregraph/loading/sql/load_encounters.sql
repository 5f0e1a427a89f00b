SELECT DISTINCT upper(e.id) AS id, start_time, stop_time,
       coalesce(base_encounter_cost, -999) AS base_encounter_cost, coalesce(total_claim_cost, -999) AS total_claim_cost,
       coalesce(payer_coverage, -999) AS payer_coverage, coalesce(upper(encounterclass), 'UNKNOWN') AS encounterclass,
       coalesce(code, -999) AS encounter_code, coalesce(reasoncode, -999) AS diagnosis_code,
       upper(patients.id) AS patient, upper(providers.id) AS provider,
       upper(organizations.id) AS organization, upper(payers.id) AS payer
FROM encounters e
LEFT JOIN patients ON upper(patients.id) = upper(e.patient)
LEFT JOIN providers ON upper(providers.id) = upper(e.provider)
LEFT JOIN organizations ON upper(organizations.id) = upper(e.organization)
LEFT JOIN payers ON upper(payers.id) = upper(e.payer)
