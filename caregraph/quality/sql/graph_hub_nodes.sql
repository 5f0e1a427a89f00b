WITH links AS (
    SELECT unnest(['HAD_ENCOUNTER', 'WAS_PROVIDER_FOR_ENCOUNTER', 'WAS_ORGANIZATION_FOR_ENCOUNTER', 'BILLED_TO',
                   'HAS_ENCOUNTER_CLASS', 'HAS_ENCOUNTER_CODE', 'HAS_DIAGNOSIS_CODE']) AS rel_type,
           unnest([patient, provider, organization, payer,
                   encounterclass, encounter_code::VARCHAR, diagnosis_code::VARCHAR]) AS node_id
    FROM {{load_encounters}}
)
SELECT rel_type, row_number() OVER (PARTITION BY rel_type ORDER BY count(*) DESC, node_id)::INT AS place, node_id,
       count(*) AS degree, count(*) / sum(count(*)) OVER (PARTITION BY rel_type) AS link_share
FROM links
WHERE node_id IS NOT NULL
GROUP BY rel_type, node_id
QUALIFY place <= 20
