SELECT encounter, e.payer AS billed_payer, upper(period.payer) AS covering_payer, upper(memberid) AS memberid,
       CASE WHEN line_no IS NULL THEN 'uncovered' WHEN e.payer = upper(period.payer) THEN 'primary'
            WHEN e.payer = upper(secondary_payer) THEN 'secondary' ELSE 'mismatch' END AS verdict
FROM {{distinct_encounters}} e
LEFT JOIN (SELECT * FROM payer_transitions WHERE payer IS NOT NULL) period
       ON upper(period.patient) = e.patient AND start_date <= start_time AND start_time < coalesce(end_date, 'infinity')
QUALIFY row_number() OVER (PARTITION BY encounter ORDER BY start_date DESC, line_no DESC) = 1
