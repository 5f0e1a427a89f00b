-- The exported conditions, as delivery 0, and the sound delivered ones.
SELECT delivery, line_no, upper(encounter) AS encounter, coalesce(code, -999) AS code,
       coalesce(upper(description), 'UNKNOWN') AS description, started_on, stopped_on
FROM (
    SELECT 0 AS delivery, line_no, encounter, code, description,
           (start_time AT TIME ZONE 'UTC')::DATE AS started_on, (stop_time AT TIME ZONE 'UTC')::DATE AS stopped_on
    FROM clinical_records WHERE dataset = 'conditions'
    UNION ALL
    SELECT delivery, line_no, fields['ENCOUNTER'], try_cast(fields['CODE'] AS BIGINT), fields['DESCRIPTION'],
           try_cast(fields['START'] AS DATE), try_cast(fields['STOP'] AS DATE)
    FROM {{well_shaped_lines}} WHERE file_name = 'conditions.csv' AND is_sound
)
