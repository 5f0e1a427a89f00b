WITH happenings AS (
    SELECT DISTINCT upper(patient) AS patient, event_time, dataset, coalesce(upper(code), 'UNKNOWN') AS code
    FROM (SELECT patient, event_time, dataset, code FROM {{clinical_events}}
          UNION ALL SELECT patient, start_time, 'encounters', code::VARCHAR FROM encounters)
    WHERE patient IS NOT NULL AND event_time IS NOT NULL
)
SELECT patient, row_number() OVER timeline AS seq, event_time, dataset, code,
       (epoch(event_time) - lag(epoch(event_time)) OVER timeline)::BIGINT AS gap_seconds
FROM happenings
WINDOW timeline AS (PARTITION BY patient ORDER BY event_time, dataset, code)
