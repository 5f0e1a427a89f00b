SELECT code,
       coalesce(last(description ORDER BY delivery, description) FILTER (description <> 'UNKNOWN'), 'UNKNOWN')
           AS description,
       min(delivery) AS first_delivery, max(delivery) FILTER (description <> 'UNKNOWN') AS described_delivery
FROM {{condition_offers}}
GROUP BY code
