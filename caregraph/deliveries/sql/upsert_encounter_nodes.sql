WITH writes AS (
    SELECT delivery, line_no, upper(id) AS id,
           {'start_time': start_time, 'stop_time': stop_time,
               'base_encounter_cost': coalesce(base_encounter_cost, -999),
            'total_claim_cost': coalesce(total_claim_cost, -999),
                'payer_coverage': coalesce(payer_coverage, -999)} AS node
    FROM (SELECT 0 AS line_no, 0 AS delivery, * FROM encounters UNION ALL SELECT * FROM {{sound_encounters}})
    WHERE id IS NOT NULL
),
folded AS (
    SELECT id, last(node ORDER BY delivery, line_no) AS final, max(delivery) AS last_delivery,
           any_value(node) FILTER (delivery = 0) AS original
    FROM writes GROUP BY id
)
SELECT id, unnest(final), last_delivery,
       CASE WHEN original IS NULL THEN 'inserted'
            WHEN final IS DISTINCT FROM original THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM folded
