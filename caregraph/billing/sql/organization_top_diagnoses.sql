WITH billed AS (
    SELECT claim, organization, count(*) OVER (PARTITION BY organization) AS n_all
    FROM (SELECT DISTINCT upper(id) AS claim, upper(appointmentid) AS encounter FROM claims)
    JOIN {{distinct_encounters}} USING (encounter)
    WHERE organization IN (SELECT upper(id) FROM organizations)
)
SELECT organization, row_number() OVER (PARTITION BY organization ORDER BY count(*) DESC, code)::INT AS place, code,
       count(*) AS n_claims, count(*) / n_all AS claim_share
FROM billed JOIN {{claim_diagnoses}} USING (claim)
WHERE code <> -999
GROUP BY organization, code, n_all
QUALIFY place <= 5
