WITH versions AS MATERIALIZED {{encounter_versions}},
known(rel_type, party) AS (
    SELECT 'HAD_ENCOUNTER', upper(id) FROM patients
    UNION SELECT 'WAS_PROVIDER_FOR_ENCOUNTER', upper(id) FROM providers
    UNION SELECT 'WAS_ORGANIZATION_FOR_ENCOUNTER', upper(id) FROM organizations
    UNION SELECT 'BILLED_TO', upper(id) FROM payers
),
named(encounter, delivery, rel_type, party) AS MATERIALIZED (
    SELECT id, delivery, 'HAD_ENCOUNTER', upper(patient) FROM versions
    UNION ALL SELECT id, delivery, 'WAS_PROVIDER_FOR_ENCOUNTER', upper(provider) FROM versions
    UNION ALL SELECT id, delivery, 'WAS_ORGANIZATION_FOR_ENCOUNTER', upper(organization) FROM versions
    UNION ALL SELECT id, delivery, 'BILLED_TO', upper(payer) FROM versions
),
ended AS (
    SELECT *, (
        SELECT min(delivery) FROM named later
        WHERE later.encounter = own.encounter AND later.rel_type = own.rel_type AND later.delivery > own.delivery
          AND later.party IS DISTINCT FROM own.party
    ) AS to_delivery
    FROM named own SEMI JOIN known USING (rel_type, party)
)
SELECT encounter, rel_type, min(delivery) AS from_delivery, to_delivery, party FROM ended GROUP BY ALL
