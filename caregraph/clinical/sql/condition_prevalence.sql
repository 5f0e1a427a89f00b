WITH aged AS (
    SELECT *, 2024 - year(birthdate) + (dayofyear(birthdate) = 1)::INT AS years
    FROM patients WHERE birthdate < '2025-01-01' AND (deathdate IS NULL OR deathdate >= '2025-01-01')
),
living AS (
    SELECT upper(id) AS patient, coalesce(upper(state), 'UNKNOWN') AS state,
           CASE gender WHEN 'F' THEN 'FEMALE' WHEN 'M' THEN 'MALE' ELSE 'OTHERWISE' END AS gender,
           CASE WHEN years < 18 THEN '0-17' WHEN years < 45 THEN '18-44' WHEN years < 65 THEN '45-64'
                ELSE '65+' END AS age_band
    FROM aged
),
sized AS (SELECT *, count(*) OVER (PARTITION BY state, gender, age_band) AS population FROM living)
SELECT state, gender, age_band, records.code, count(DISTINCT sized.patient) AS n_patients, population,
       n_patients / population AS prevalence
FROM sized
JOIN {{distinct_encounters}} e USING (patient)
JOIN clinical_records records ON upper(records.encounter) = e.encounter
WHERE dataset = 'conditions' AND records.code IS NOT NULL
GROUP BY state, gender, age_band, records.code, population
