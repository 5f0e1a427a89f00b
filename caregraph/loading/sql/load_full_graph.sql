WITH written(dataset, step, written) AS (
    SELECT 'patients', 1, count(DISTINCT upper(id)) FROM patients
    UNION ALL SELECT 'organizations', 2, count(DISTINCT upper(id)) FROM organizations
    UNION ALL SELECT 'providers', 3, count(DISTINCT upper(id)) FROM providers
    UNION ALL SELECT 'payers', 4, count(DISTINCT upper(id)) FROM payers
    UNION ALL SELECT 'encounters', 5, count(DISTINCT upper(id)) FROM encounters
    UNION ALL SELECT 'claims', 6, count(DISTINCT upper(id)) FROM claims
    UNION ALL SELECT 'conditions', 7, count(*) FROM {{load_conditions}}
    UNION ALL SELECT 'observations', 8, count(*) FROM {{load_observations}}
    UNION ALL SELECT 'supplies', 9, count(*) FROM {{load_supplies}}
    UNION ALL SELECT 'procedures', 10, count(*) FROM {{load_procedures}}
    UNION ALL SELECT 'devices', 11, count(*) FROM {{load_devices}}
    UNION ALL SELECT 'immunizations', 12, count(*) FROM {{load_immunizations}}
    UNION ALL SELECT 'medications', 13, count(*) FROM {{load_medications}}
    UNION ALL SELECT 'allergies', 14, count(*) FROM {{load_allergies}}
    UNION ALL SELECT 'imaging_studies', 15, count(*) FROM {{load_imaging_studies}}
    UNION ALL SELECT 'careplans', 16, count(*) FROM {{load_careplans}}
    UNION ALL SELECT 'payer_transitions', 17, count(*) FROM {{load_payer_transitions}}
    UNION ALL SELECT 'claims_transactions', 18, count(DISTINCT upper(id)) FROM claims_transactions
),
source_rows AS (
    SELECT dataset AS name FROM clinical_records
    UNION ALL SELECT 'patients' FROM patients
    UNION ALL SELECT 'organizations' FROM organizations
    UNION ALL SELECT 'providers' FROM providers
    UNION ALL SELECT 'payers' FROM payers
    UNION ALL SELECT 'encounters' FROM encounters
    UNION ALL SELECT 'claims' FROM claims
    UNION ALL SELECT 'observations' FROM observations
    UNION ALL SELECT 'payer_transitions' FROM payer_transitions
    UNION ALL SELECT 'claims_transactions' FROM claims_transactions
)
SELECT dataset, step, (SELECT count(*) FROM source_rows WHERE name = dataset) AS rows_read, written FROM written
