SELECT message_id, upper(request.patient) AS patient, upper(encounter_id) AS encounter,
       CASE WHEN patients.id IS NULL THEN 'unknown_patient'
            WHEN e.encounter IS NULL THEN 'not_found'
            WHEN e.patient = upper(request.patient) THEN 'allowed'
            ELSE 'denied' END AS decision,
       CASE WHEN decision = 'allowed' THEN e.start_time END AS start_time
FROM {{route_chat_messages}} request
LEFT JOIN patients ON upper(patients.id) = upper(request.patient)
LEFT JOIN {{distinct_encounters}} e ON e.encounter = upper(encounter_id)
WHERE route = 'encounter_summary'
