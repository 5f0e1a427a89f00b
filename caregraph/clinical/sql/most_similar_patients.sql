WITH had AS (SELECT *, count(*) OVER (PARTITION BY patient) AS n FROM {{patient_conditions}} QUALIFY n >= 3),
compared AS (
    SELECT a.patient, b.patient AS neighbour, count(*) / (a.n + b.n - count(*)) AS similarity
    FROM had a JOIN had b ON a.code = b.code AND a.patient <> b.patient
    GROUP BY a.patient, b.patient, a.n, b.n
)
SELECT patient, neighbour, row_number() OVER (PARTITION BY patient ORDER BY similarity DESC, neighbour)::INT AS place,
       similarity
FROM compared
WHERE similarity >= 0.3
QUALIFY place <= 5
