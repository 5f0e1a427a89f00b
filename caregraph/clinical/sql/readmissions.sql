WITH stays AS (
    SELECT * FROM {{distinct_encounters}}
    WHERE encounterclass = 'INPATIENT' AND patient IS NOT NULL AND stop_time >= start_time
)
SELECT stay.encounter, stay.patient, stay.stop_time, min(later.start_time) AS next_admission,
       coalesce(epoch(next_admission) - epoch(stay.stop_time) <= 30 * 86400, false) AS readmitted
FROM stays stay LEFT JOIN stays later ON later.patient = stay.patient AND later.start_time > stay.stop_time
GROUP BY 1, 2, 3
