WITH priced AS (
    SELECT *, year(start_time AT TIME ZONE 'UTC')::INT AS cost_year,
           coalesce(round(total_claim_cost * 100), 0) AS billed, coalesce(round(payer_coverage * 100), 0) AS covered
    FROM {{registered_encounters}} WHERE start_time IS NOT NULL
)
SELECT patient, cost_year, count(*) AS n_encounters, count(*) - count(total_claim_cost) AS n_unpriced,
       sum(billed)::BIGINT AS billed_cents, sum(covered)::BIGINT AS covered_cents,
       sum(greatest(billed - covered, 0))::BIGINT AS own_cents,
       sum(own_cents) OVER (PARTITION BY patient ORDER BY cost_year)::BIGINT AS own_to_date_cents
FROM priced
GROUP BY patient, cost_year
