WITH owners AS (SELECT upper(id) AS owner FROM patients),
visits AS (SELECT owner, encounters.* FROM owners JOIN encounters ON upper(patient) = owner),
gathered(patient, dataset) AS (
    SELECT owner, 'patients' FROM owners
    UNION ALL SELECT owner, 'encounters' FROM visits
    UNION ALL SELECT owner, 'claims' FROM owners JOIN claims ON upper(patientid) = owner
    UNION ALL SELECT owner, 'claims_transactions' FROM owners JOIN claims_transactions ON upper(patientid) = owner
    UNION ALL SELECT owner, 'payer_transitions' FROM owners JOIN payer_transitions ON patient = lower(owner)
    UNION ALL SELECT owner, 'organizations'
              FROM (SELECT DISTINCT owner, organization AS id FROM visits) JOIN organizations USING (id)
    UNION ALL SELECT owner, 'providers' FROM (SELECT DISTINCT owner, provider AS id
        FROM visits) JOIN providers USING (id)
    UNION ALL SELECT owner, 'payers' FROM (SELECT DISTINCT owner, payer AS id FROM visits) JOIN payers USING (id)
    UNION ALL SELECT owner, dataset
              FROM (SELECT DISTINCT owner, id AS encounter FROM visits) JOIN {{clinical_events}} USING (encounter)
)
SELECT patient, dataset, count(*) AS n_records FROM gathered GROUP BY ALL
