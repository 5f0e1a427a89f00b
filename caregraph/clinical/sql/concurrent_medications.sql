WITH courses AS (
    SELECT upper(patient) AS patient, code, start_time, coalesce(stop_time, 'infinity') AS end_time
    FROM clinical_records
    WHERE dataset = 'medications' AND patient IS NOT NULL AND code IS NOT NULL AND end_time > start_time
),
instants AS (
    SELECT patient, begun.start_time AS instant, count(DISTINCT running.code) AS taken
    FROM courses begun JOIN courses running USING (patient)
    WHERE running.start_time <= begun.start_time AND begun.start_time < running.end_time
    GROUP BY 1, 2
)
SELECT patient, n_drugs, max(taken) AS peak_drugs, first(instant ORDER BY taken DESC, instant) AS peak_from
FROM instants JOIN (SELECT patient, count(DISTINCT code) AS n_drugs FROM courses GROUP BY patient) USING (patient)
GROUP BY patient, n_drugs
