WITH closed AS (
    SELECT upper(id) AS id FROM patients
    WHERE upper(id) IN (
        SELECT upper(patient) FROM chat_messages WHERE sender = 'user' AND contains(lower(message), 'close my account')
    )
),
visits AS (SELECT upper(id) AS id, (upper(patient) IN (FROM closed)) IS TRUE AS is_removed FROM encounters),
bills AS (
    SELECT upper(id) AS id, (upper(appointmentid) IN (SELECT id FROM visits WHERE is_removed)) IS TRUE AS is_removed
    FROM claims
)
SELECT 'Patient' AS node_label, upper(id) AS node_id FROM patients WHERE upper(id) NOT IN (FROM closed)
UNION SELECT 'Encounter', id FROM visits WHERE NOT is_removed
UNION SELECT 'Claim', id FROM bills WHERE NOT is_removed
UNION SELECT 'ClaimTransaction', upper(id) FROM claims_transactions
      WHERE (upper(claimid) IN (SELECT id FROM bills WHERE is_removed)) IS NOT TRUE
UNION SELECT if(dataset = 'careplans', 'Careplan', 'ImagingStudy'), coalesce(upper(records.id), 'UNKNOWN')
      FROM clinical_records records LEFT JOIN visits ON visits.id = upper(encounter)
      WHERE dataset IN ('careplans', 'imaging_studies')
      GROUP BY 1, 2 HAVING bool_and(is_removed) IS NOT TRUE
