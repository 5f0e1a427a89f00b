SELECT DISTINCT upper(patient) AS patient, code
FROM clinical_records
WHERE dataset = 'conditions' AND patient IS NOT NULL AND code IS NOT NULL
