SELECT upper(id) AS patient,
       if(encounter IS NULL, 0, row_number() OVER (PARTITION BY id ORDER BY start_time NULLS LAST, encounter)) AS seq,
       encounter, start_time, stop_time
FROM patients LEFT JOIN {{distinct_encounters}} e ON e.patient = upper(id)
