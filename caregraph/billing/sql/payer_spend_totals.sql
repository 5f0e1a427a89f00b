WITH spent AS (
    SELECT coalesce(upper(payers.id), 'UNKNOWN') AS payer, coalesce(encounterclass, 'UNKNOWN') AS encounterclass,
           coalesce(year(start_time AT TIME ZONE 'UTC'), -999)::INT AS spend_year, patient,
           round(total_claim_cost * 100) AS billed, round(payer_coverage * 100) AS covered
    FROM {{distinct_encounters}} e LEFT JOIN payers ON upper(payers.id) = e.payer
)
SELECT (3 - grouping(payer) - grouping(spend_year) - grouping(encounterclass))::INT AS depth,
       payer, spend_year, encounterclass, count(*) AS n_encounters, count(DISTINCT patient) AS n_patients,
       coalesce(sum(billed), 0)::BIGINT AS billed_cents, coalesce(sum(covered), 0)::BIGINT AS covered_cents
FROM spent
GROUP BY ROLLUP (payer, spend_year, encounterclass)
