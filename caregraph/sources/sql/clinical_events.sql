-- The rows of all ten clinical files.
SELECT dataset, line_no, patient, encounter, start_time AS event_time,
       if(dataset = 'imaging_studies', procedure_code, code)::VARCHAR AS code
FROM clinical_records
UNION ALL
SELECT 'observations', line_no, patient, encounter, obs_time, code FROM observations
