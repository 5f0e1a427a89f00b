WITH cleaned AS (
    SELECT line_no, upper(COLUMNS(['patient', 'payer', 'secondary_payer'])),
           coalesce(COLUMNS(['start_date', 'end_date']), TIMESTAMPTZ '1900-01-01 00:00:00+00'),
           coalesce(upper(COLUMNS(['memberid', 'plan_ownership', 'owner_name'])), 'UNKNOWN')
    FROM payer_transitions
),
offers AS (
    SELECT *, 'PRIMARY' AS offered_as FROM cleaned
    UNION ALL
    SELECT * REPLACE (secondary_payer AS payer), 'SECONDARY' FROM cleaned
)
SELECT patient, payer, max(offered_as) AS cover_type,
       last(start_date ORDER BY offered_as, line_no) AS start_date,
       last(end_date ORDER BY offered_as, line_no) AS end_date,
       arg_max(memberid, line_no) FILTER (offered_as = 'PRIMARY') AS memberid,
       arg_max(plan_ownership, line_no) FILTER (offered_as = 'PRIMARY') AS plan_ownership,
       arg_max(owner_name, line_no) FILTER (offered_as = 'PRIMARY') AS owner_name
FROM offers
WHERE patient IN (SELECT upper(id) FROM patients) AND payer IN (SELECT upper(id) FROM payers)
GROUP BY patient, payer
