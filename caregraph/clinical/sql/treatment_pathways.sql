WITH firsts AS (
    SELECT visits.patient, records.reasoncode, dataset || ':' || records.code AS treatment,
           min(epoch(records.start_time)) AS began
    FROM clinical_records records JOIN {{registered_encounters}} visits ON visits.encounter = upper(records.encounter)
    WHERE dataset IN ('medications', 'procedures', 'careplans')
      AND records.code IS NOT NULL AND records.reasoncode IS NOT NULL AND records.start_time IS NOT NULL
    GROUP BY ALL
),
steps AS (
    SELECT reasoncode, (row_number() OVER pathway)::INT AS step,
           lag(treatment, 1, 'START') OVER pathway AS previous_treatment, treatment,
           (began - lag(began) OVER pathway) / 86400 AS gap_days,
           count(DISTINCT patient) OVER (PARTITION BY reasoncode) AS n_treated
    FROM firsts
    WINDOW pathway AS (PARTITION BY patient, reasoncode ORDER BY began, treatment)
)
SELECT reasoncode, step, previous_treatment, treatment, count(*) AS n_patients,
       count(*) / any_value(n_treated) AS patient_share, avg(gap_days) AS mean_gap_days
FROM steps
GROUP BY ALL
