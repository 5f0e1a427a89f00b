WITH visits AS (SELECT 0 AS line_no, 0 AS delivery, * FROM encounters UNION ALL SELECT * FROM {{sound_encounters}}),
offered(rel_type, encounter, other, delivery) AS (
    SELECT unnest(['HAS_ENCOUNTER_CLASS', 'HAS_ENCOUNTER_CODE', 'HAS_DIAGNOSIS_CODE', 'HAD_ENCOUNTER',
                   'WAS_PROVIDER_FOR_ENCOUNTER', 'WAS_ORGANIZATION_FOR_ENCOUNTER', 'BILLED_TO']),
           upper(visits.id),
           unnest([coalesce(upper(encounterclass), 'UNKNOWN'), coalesce(code, -999)::VARCHAR,
                   coalesce(reasoncode, -999)::VARCHAR, patients.id, providers.id, organizations.id, payers.id]),
           delivery
    FROM visits
    LEFT JOIN patients ON upper(patients.id) = upper(visits.patient)
    LEFT JOIN providers ON upper(providers.id) = upper(visits.provider)
    LEFT JOIN organizations ON upper(organizations.id) = upper(visits.organization)
    LEFT JOIN payers ON upper(payers.id) = upper(visits.payer)
    UNION ALL
    SELECT 'RECORDED_CONDITION', encounter, code::VARCHAR, delivery
    FROM {{condition_offers}} offer
    WHERE EXISTS (SELECT * FROM visits WHERE upper(id) = encounter AND visits.delivery <= offer.delivery)
)
SELECT rel_type, count(DISTINCT (encounter, other)) FILTER (delivery = 0) AS links_before,
       count(DISTINCT (encounter, other)) AS links_after
FROM offered
WHERE encounter IS NOT NULL AND other IS NOT NULL
GROUP BY rel_type
