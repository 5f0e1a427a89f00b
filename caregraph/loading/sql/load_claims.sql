WITH bills AS (SELECT DISTINCT * REPLACE (upper(id) AS id) FROM claims),
offered AS (
    SELECT id AS claim, unnest(['payer', 'payer', 'provider', 'provider', 'provider']) AS kind,
           unnest(['PRIMARY', 'SECONDARY', 'PRIMARY', 'REFERRING', 'SUPERVISING']) AS role,
               unnest([1, 2, 1, 2, 3]) AS turn,
           upper(unnest([primarypatientinsuranceid, secondarypatientinsuranceid,
                         providerid, referringproviderid, supervisingproviderid])) AS party
    FROM bills
),
roles AS (
    SELECT claim, kind, party, party || ':' || arg_max(role, turn) AS entry
    FROM offered
    WHERE (kind = 'payer' AND party IN (SELECT upper(id) FROM payers))
       OR (kind = 'provider' AND party IN (SELECT upper(id) FROM providers))
    GROUP BY claim, kind, party
),
role_lists AS (
    SELECT claim AS id, string_agg(entry, ',' ORDER BY party) FILTER (kind = 'payer') AS payer_roles,
           string_agg(entry, ',' ORDER BY party) FILTER (kind = 'provider') AS provider_roles
    FROM roles GROUP BY claim
),
code_lists AS (
    SELECT claim AS id, string_agg(code, ',' ORDER BY code) AS codes FROM {{claim_diagnoses}} WHERE code <> -999
           GROUP BY claim
)
SELECT id, coalesce(COLUMNS('departmentid'), -999), currentillnessdate, servicedate,
       coalesce(upper(COLUMNS('^status')), 'UNKNOWN'), coalesce(COLUMNS('^outstanding'), 0), COLUMNS('^lastbilleddate'),
       coalesce(COLUMNS('^healthcareclaimtypeid'), -999),
       CASE WHEN upper(appointmentid) IN (SELECT upper(id) FROM encounters) THEN upper(appointmentid) END AS encounter,
       coalesce(codes, '') AS diagnosis_codes, coalesce(payer_roles, '') AS payer_roles,
       coalesce(provider_roles, '') AS provider_roles
FROM bills LEFT JOIN code_lists USING (id) LEFT JOIN role_lists USING (id)
