WITH referring(dataset, column_name, kind, referred) AS (
    SELECT 'providers', 'organization', 'organization', organization FROM providers
    UNION ALL SELECT 'encounters', 'patient', 'patient', patient FROM encounters
    UNION ALL SELECT 'encounters', 'organization', 'organization', organization FROM encounters
    UNION ALL SELECT 'encounters', 'provider', 'provider', provider FROM encounters
    UNION ALL SELECT 'encounters', 'payer', 'payer', payer FROM encounters
    UNION ALL SELECT 'claims', 'appointmentid', 'encounter', appointmentid FROM claims
    UNION ALL SELECT 'claims', 'primarypatientinsuranceid', 'payer', primarypatientinsuranceid FROM claims
    UNION ALL SELECT 'claims', 'secondarypatientinsuranceid', 'payer', secondarypatientinsuranceid FROM claims
    UNION ALL SELECT 'claims', 'providerid', 'provider', providerid FROM claims
    UNION ALL SELECT 'claims', 'referringproviderid', 'provider', referringproviderid FROM claims
    UNION ALL SELECT 'claims', 'supervisingproviderid', 'provider', supervisingproviderid FROM claims
    UNION ALL SELECT 'claims_transactions', 'claimid', 'claim', claimid FROM claims_transactions
    UNION ALL SELECT 'payer_transitions', 'patient', 'patient', patient FROM payer_transitions
    UNION ALL SELECT 'payer_transitions', 'payer', 'payer', payer FROM payer_transitions
    UNION ALL SELECT 'payer_transitions', 'secondary_payer', 'payer', secondary_payer FROM payer_transitions
    UNION ALL SELECT dataset, 'encounter', 'encounter', encounter FROM {{clinical_events}}
    UNION ALL SELECT dataset, 'payer', 'payer', payer FROM clinical_records WHERE dataset = 'medications'
),
known(kind, id) AS (
    SELECT 'organization', upper(id) FROM organizations
    UNION SELECT 'patient', upper(id) FROM patients
    UNION SELECT 'provider', upper(id) FROM providers
    UNION SELECT 'payer', upper(id) FROM payers
    UNION SELECT 'encounter', upper(id) FROM encounters
    UNION SELECT 'claim', upper(id) FROM claims
)
SELECT dataset, column_name, count(*) AS n_rows, count(*) - count(referred) AS n_null,
       count(referred) FILTER (id IS NULL) AS n_dangling,
       count(DISTINCT upper(referred)) FILTER (id IS NULL) AS n_missing_ids
FROM referring LEFT JOIN known ON known.kind = referring.kind AND id = upper(referred)
GROUP BY dataset, column_name
