WITH offered(rel_type, src, dst, referred, kind) AS (
    SELECT 'BELONGS_TO', id, organization, organization, 'organization' FROM providers
    UNION ALL SELECT 'HAD_ENCOUNTER', patient, id, patient, 'patient' FROM encounters
    UNION ALL SELECT 'WAS_PROVIDER_FOR_ENCOUNTER', provider, id, provider, 'provider' FROM encounters
    UNION ALL SELECT 'WAS_ORGANIZATION_FOR_ENCOUNTER', organization, id, organization, 'organization' FROM encounters
    UNION ALL SELECT 'BILLED_TO', id, payer, payer, 'payer' FROM encounters
    UNION ALL SELECT 'HAS_CLAIM', appointmentid, id, appointmentid, 'encounter' FROM claims
    UNION ALL SELECT 'IS_PAYER_FOR', party, id, party, 'payer'
              FROM claims, unnest([primarypatientinsuranceid, secondarypatientinsuranceid]) AS named(party)
    UNION ALL SELECT 'WAS_PROVIDER_FOR', party, id, party, 'provider'
              FROM claims, unnest([providerid, referringproviderid, supervisingproviderid]) AS named(party)
),
known(kind, id) AS (
    SELECT 'organization', id FROM organizations
    UNION ALL SELECT 'patient', id FROM patients
    UNION ALL SELECT 'provider', id FROM providers
    UNION ALL SELECT 'payer', id FROM payers
    UNION ALL SELECT 'encounter', id FROM encounters
)
SELECT DISTINCT rel_type, upper(src) AS src, upper(dst) AS dst
FROM offered JOIN known ON known.kind = offered.kind AND upper(known.id) = upper(referred)
