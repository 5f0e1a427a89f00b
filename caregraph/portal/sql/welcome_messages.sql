WITH listed AS (
    SELECT *, concat_ws('; ', 'Encounter ' || encounter, 'on ' || (start_time AT TIME ZONE 'UTC')::DATE,
                        'at ' || nullif(org_name, 'UNKNOWN'), 'treated by ' || nullif(provider_name, 'UNKNOWN')) AS line
    FROM {{latest_encounters}}
)
SELECT message_id, patient, display_name, coalesce(string_agg(line, chr(10) ORDER BY recency), '') AS latest_encounters,
       concat_ws(chr(10), 'List my claims with their all details?',
                 'Encounter Summary = ''' || arg_min(encounter, recency) || '''',
                 'List my encounters with ids, start and end dates?') AS starter_questions
FROM {{patient_login_lookup}} LEFT JOIN listed USING (patient)
WHERE outcome = 'matched'
GROUP BY message_id, patient, display_name
