WITH records AS {{cleaned_records}},
roles AS (
    SELECT id, unnest(['IS_PAYER_FOR', 'IS_PAYER_FOR', 'WAS_PROVIDER_FOR', 'WAS_PROVIDER_FOR', 'WAS_PROVIDER_FOR'])
           AS kind,
           unnest([1, 2, 1, 2, 3]) AS role,
           upper(unnest([primarypatientinsuranceid, secondarypatientinsuranceid,
                         providerid, referringproviderid, supervisingproviderid])) AS party
    FROM claims
),
covers AS (
    SELECT upper(patient) AS member, upper(unnest([payer, secondary_payer])) AS insurer,
           unnest([[coalesce(upper(text), 'UNKNOWN') FOR text IN [memberid, plan_ownership, owner_name]], []])
               AS membership,
           coalesce(COLUMNS(['start_date', 'end_date']), TIMESTAMPTZ '1900-01-01 00:00:00+00')
    FROM payer_transitions
),
offered(rel_type, link, version) AS (
    SELECT kind, json_array(id, party), json_array(role) FROM roles
    WHERE if(kind = 'IS_PAYER_FOR', party IN (SELECT upper(id) FROM payers), party IN (SELECT upper(id) FROM providers))
    UNION
    SELECT unnest(['HAS_PAYER', 'HAS_CUSTOMER']), json_array(member, insurer),
           json_array(membership, start_date, end_date)
    FROM covers WHERE member IN (SELECT upper(id) FROM patients) AND insurer IN (SELECT upper(id) FROM payers)
    UNION
    SELECT 'RECORDED_OBSERVATION', json_array(upper(encounter), coalesce(upper(code), 'UNKNOWN')),
           json_array(obs_time, [coalesce(upper(text), 'UNKNOWN') FOR text IN [category, obs_value, units]])
    FROM observations WHERE upper(encounter) IN (SELECT upper(id) FROM encounters)
    UNION
    SELECT 'RECORDED_CONDITION', json_array(encounter, code), json_array(started_on, stopped_on)
    FROM records WHERE dataset = 'conditions' AND linked
    UNION
    SELECT 'USED_SUPPLY', json_array(encounter, code), json_array(started_on, coalesce(quantity, -999))
    FROM records WHERE dataset = 'supplies' AND linked
    UNION
    SELECT 'ADMINISTERED_IMMUNIZATION', json_array(encounter, code), json_array(filled_start, coalesce(base_cost, 0))
    FROM records WHERE dataset = 'immunizations' AND linked
    UNION
    SELECT 'COVERED_BY_PAYER', json_array(encounter, code, payer, filled_start, filled_stop),
           json_array(coalesce(payer_coverage, 0))
    FROM records WHERE dataset = 'medications' AND payer IN (SELECT upper(id) FROM payers)
    UNION
    SELECT 'HAS_REACTION_CODE', json_array(encounter, code, code_system, started_on, stopped_at, reaction),
           json_array(coalesce(upper(severity), 'UNKNOWN'))
    FROM (SELECT *, unnest([reaction1, reaction2]) AS reaction, unnest([severity1, severity2]) AS severity FROM records)
    WHERE dataset = 'allergies' AND started_on IS NOT NULL AND reaction <> -999
)
SELECT rel_type, count(*) AS n_links, count(*) FILTER (n > 1) AS n_merged, sum(n - 1)::BIGINT AS n_lost
FROM (SELECT rel_type, count(*) AS n FROM offered GROUP BY rel_type, link)
GROUP BY rel_type
