-- clinical_records with the fillers that node keys need, and whether the encounter exists.
SELECT * REPLACE (
           coalesce(upper(encounter), 'UNKNOWN') AS encounter, coalesce(upper(id), 'UNKNOWN') AS id,
           coalesce(code, -999) AS code, coalesce(reasoncode, -999) AS reasoncode,
           coalesce(upper(description), 'UNKNOWN') AS description,
           coalesce(upper(payer), 'UNKNOWN') AS payer, coalesce(upper(udi), 'UNKNOWN') AS udi,
           CASE WHEN code_system = 'Unknown' THEN 'SNOMEDCT' ELSE coalesce(upper(code_system), 'UNKNOWN') END
               AS code_system
       ),
       (start_time AT TIME ZONE 'UTC')::DATE AS started_on,
       (stop_time AT TIME ZONE 'UTC')::DATE AS stopped_on,
       coalesce(start_time, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS filled_start,
       coalesce(stop_time, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS filled_stop,
       coalesce(CASE WHEN regexp_full_match(stop_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                     THEN try_cast(stop_text || '+00' AS TIMESTAMPTZ) END,
                TIMESTAMPTZ '1900-01-01 00:00:00+00') AS stopped_at,
       coalesce(upper(encounter) IN (SELECT upper(id) FROM encounters), false) AS linked
FROM clinical_records
