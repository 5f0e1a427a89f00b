WITH codes AS (SELECT DISTINCT upper(encounter) AS encounter, dataset, upper(code) AS code FROM {{clinical_events}}),
per_file AS (
    SELECT encounter, dataset,
           string_agg(code, ',' ORDER BY CASE WHEN dataset <> 'observations' THEN code::BIGINT END, code) AS listed
    FROM codes GROUP BY encounter, dataset
),
per_encounter AS (SELECT encounter, map_from_entries(list((dataset, listed))) AS lists FROM per_file GROUP BY encounter)
SELECT encounter, patient, start_time, stop_time, coalesce(encounterclass, 'UNKNOWN') AS encounterclass,
       coalesce(lists['conditions'], '') AS condition_codes, coalesce(lists['observations'], '') AS observation_codes,
       coalesce(lists['procedures'], '') AS procedure_codes, coalesce(lists['medications'], '') AS medication_codes,
       coalesce(lists['immunizations'], '') AS immunization_codes, coalesce(lists['allergies'], '') AS allergy_codes,
       coalesce(lists['devices'], '') AS device_codes, coalesce(lists['supplies'], '') AS supply_codes,
       coalesce(lists['careplans'], '') AS careplan_codes, coalesce(lists['imaging_studies'], '') AS imaging_codes,
       (SELECT count(DISTINCT id) FROM claims WHERE upper(appointmentid) = e.encounter) AS n_claims
FROM {{registered_encounters}} e LEFT JOIN per_encounter USING (encounter)
