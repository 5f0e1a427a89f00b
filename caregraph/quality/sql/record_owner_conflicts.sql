WITH records(dataset, record_id, encounter, stated_patient) AS (
    SELECT 'claims', upper(id), upper(appointmentid), upper(patientid) FROM claims
    UNION SELECT dataset, line_no::VARCHAR, upper(encounter), upper(patient) FROM {{clinical_events}}
)
SELECT records.*, patient AS encounter_patient
FROM records JOIN {{distinct_encounters}} USING (encounter)
WHERE stated_patient <> patient
