SELECT line_no, delivery, fields['Id'] AS id,
       try_cast(fields['START'] AS TIMESTAMPTZ) AS start_time, try_cast(fields['STOP'] AS TIMESTAMPTZ) AS stop_time,
       fields['PATIENT'] AS patient, fields['ORGANIZATION'] AS organization, fields['PROVIDER'] AS provider,
       fields['PAYER'] AS payer, fields['ENCOUNTERCLASS'] AS encounterclass, try_cast(fields['CODE'] AS BIGINT) AS code,
       fields['DESCRIPTION'] AS description, try_cast(fields['BASE_ENCOUNTER_COST'] AS DOUBLE) AS base_encounter_cost,
       try_cast(fields['TOTAL_CLAIM_COST'] AS DOUBLE) AS total_claim_cost,
       try_cast(fields['PAYER_COVERAGE'] AS DOUBLE) AS payer_coverage,
       try_cast(fields['REASONCODE'] AS BIGINT) AS reasoncode, fields['REASONDESCRIPTION'] AS reasondescription
FROM {{well_shaped_lines}}
WHERE file_name = 'encounters.csv' AND is_sound
