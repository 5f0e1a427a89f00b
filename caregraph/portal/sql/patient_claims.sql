WITH insurers AS (SELECT upper(id) AS id, coalesce(upper(payer_name), 'UNKNOWN') AS name FROM payers),
clinicians AS (SELECT upper(id) AS id, coalesce(upper(provider_name), 'UNKNOWN') AS name FROM providers),
booked AS (SELECT claim, count(*) AS n, sum(charged) AS charged, sum(paid) AS paid FROM {{bookings}} GROUP BY claim)
SELECT DISTINCT upper(claims.id) AS claim, patient, encounter, servicedate,
       coalesce(upper(COLUMNS('^status')), 'UNKNOWN'),
       first_payer.name AS primary_payer, second_payer.name AS secondary_payer, clinicians.name AS provider_name,
       (coalesce(round(outstanding1 * 100), 0) + coalesce(round(outstanding2 * 100), 0)
        + coalesce(round(outstandingp * 100), 0))::BIGINT AS outstanding_cents,
       coalesce(n, 0) AS n_transactions, coalesce(charged, 0)::BIGINT AS charged_cents,
       coalesce(paid, 0)::BIGINT AS paid_cents
FROM claims
JOIN {{registered_encounters}} ON encounter = upper(appointmentid)
LEFT JOIN insurers first_payer ON first_payer.id = upper(primarypatientinsuranceid)
LEFT JOIN insurers second_payer ON second_payer.id = upper(secondarypatientinsuranceid)
LEFT JOIN clinicians ON clinicians.id = upper(providerid)
LEFT JOIN booked ON booked.claim = upper(claims.id)
