WITH episodes AS (
    SELECT upper(patient) AS patient, dataset, code, start_time, last(stop_time ORDER BY line_no) AS stop_time
    FROM clinical_records
    WHERE dataset IN ('conditions', 'medications', 'careplans', 'devices') AND code IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT patient, dataset, code, min(start_time) AS active_since, count(*) AS n_episodes,
       bool_or(stop_time IS NULL) AS open_ended
FROM episodes
WHERE start_time <= '2025-01-01 00:00:00+00' AND coalesce(stop_time, 'infinity') > '2025-01-01 00:00:00+00'
  AND patient IN (SELECT upper(id) FROM patients WHERE deathdate IS NULL OR deathdate >= '2025-01-01')
GROUP BY patient, dataset, code
