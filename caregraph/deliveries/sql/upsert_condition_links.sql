WITH existing AS (
    SELECT upper(id) AS encounter, min(delivery) AS since
    FROM (SELECT id, 0 AS delivery FROM encounters UNION ALL SELECT id, delivery FROM {{sound_encounters}})
    GROUP BY 1
)
SELECT encounter, code, started_on, stopped_on, delivery AS last_delivery
FROM {{condition_offers}} JOIN existing USING (encounter)
WHERE since <= delivery
QUALIFY row_number() OVER (PARTITION BY encounter, code ORDER BY delivery DESC, line_no DESC) = 1
