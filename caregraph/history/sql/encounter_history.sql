WITH visits AS (SELECT DISTINCT id AS visit, patient AS owner, organization, provider, payer FROM encounters),
bills AS (SELECT visit, upper(id) AS claim FROM visits JOIN claims ON upper(appointmentid) = upper(visit)),
gathered(visit, dataset) AS (
    SELECT id, 'encounters' FROM encounters
    UNION ALL SELECT visit, 'patients' FROM visits JOIN patients ON upper(id) = upper(owner)
    UNION ALL SELECT visit, 'claims' FROM bills
    UNION ALL SELECT visit, 'claims_transactions'
              FROM (SELECT DISTINCT * FROM bills) JOIN claims_transactions ON upper(claimid) = claim
    UNION ALL SELECT visit, 'organizations' FROM visits JOIN organizations ON id = visits.organization
    UNION ALL SELECT visit, 'providers' FROM visits JOIN providers ON id = visits.provider
    UNION ALL SELECT visit, 'payers' FROM visits JOIN payers ON id = visits.payer
    UNION ALL SELECT visit, dataset FROM visits JOIN {{clinical_events}} ON encounter = visit
    UNION ALL SELECT visit, 'payer_transitions' FROM visits JOIN payer_transitions ON patient = lower(owner)
)
SELECT upper(visit) AS encounter, dataset, count(*) AS n_records FROM gathered GROUP BY ALL
