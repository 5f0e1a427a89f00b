WITH had AS (SELECT *, count(*) OVER (PARTITION BY code) AS n FROM {{patient_conditions}})
SELECT a.code AS code_a, b.code AS code_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT patient) FROM had) / (a.n * b.n) AS lift
FROM had a JOIN had b ON a.patient = b.patient AND a.code < b.code
GROUP BY a.code, b.code, a.n, b.n
HAVING n_both >= 3
