WITH places AS {{party_places}},
counts(node_label, n_nodes) AS (
    SELECT 'Patient', count(*) FROM patients
    UNION ALL SELECT 'Organization', count(*) FROM organizations
    UNION ALL SELECT 'Provider', count(*) FROM providers
    UNION ALL SELECT 'Payer', count(*) FROM payers
    UNION ALL SELECT 'Encounter', count(DISTINCT id) FROM encounters
    UNION ALL SELECT 'Claim', count(DISTINCT id) FROM claims
    UNION ALL SELECT 'ClaimTransaction', count(DISTINCT id) FROM claims_transactions
    UNION ALL SELECT 'Careplan', count(*) FROM {{load_careplans}}
    UNION ALL SELECT 'ImagingStudy', count(*) FROM {{load_imaging_studies}}
    UNION ALL SELECT 'Procedure', count(*) FROM {{load_procedures}}
    UNION ALL SELECT 'Device', count(*) FROM {{load_devices}}
    UNION ALL SELECT 'Medication', count(*) FROM {{load_medications}}
    UNION ALL SELECT 'Allergy', count(*) FROM {{load_allergies}}
    UNION ALL SELECT 'Race', count(DISTINCT coalesce(upper(race), 'UNKNOWN')) FROM patients
    UNION ALL SELECT 'Ethnicity', count(DISTINCT coalesce(upper(ethnicity), 'UNKNOWN')) FROM patients
    UNION ALL SELECT 'EncounterClass', count(DISTINCT coalesce(upper(encounterclass), 'UNKNOWN')) FROM encounters
    UNION ALL SELECT 'Gender', count(*)
              FROM (SELECT gender FROM {{load_patients}} UNION SELECT gender FROM {{load_providers}})
    UNION ALL SELECT 'Address', count(DISTINCT (address, zipcode)) FROM places
    UNION ALL SELECT 'City', count(DISTINCT city) FROM places
    UNION ALL SELECT 'County', count(DISTINCT county) FROM places
    UNION ALL SELECT 'State', count(DISTINCT state) FROM places
    UNION ALL SELECT 'SNOMEDCT', count(*) FROM {{snomed_dictionary}}
    UNION ALL SELECT code_system, count(*) FROM {{code_dictionaries_by_system}} GROUP BY code_system
)
SELECT * FROM counts WHERE n_nodes > 0
