WITH shares(id, party, payer, status, amount, billed_at, servicedate) AS (
    SELECT id, 'PRIMARY', primarypatientinsuranceid, status1, outstanding1, lastbilleddate1, servicedate FROM claims
    UNION SELECT id, 'SECONDARY', secondarypatientinsuranceid, status2, outstanding2, lastbilleddate2, servicedate
        FROM claims
    UNION SELECT id, 'PATIENT', NULL, statusp, outstandingp, lastbilleddatep, servicedate FROM claims
),
aged AS (SELECT *, DATE '2025-01-01' - (coalesce(billed_at, servicedate) AT TIME ZONE 'UTC')::DATE AS age FROM shares)
SELECT party, if(party = 'PATIENT', 'PATIENT', coalesce(upper(payers.id), 'UNKNOWN')) AS debtor,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' WHEN age > 90 THEN '91+'
            ELSE 'undated' END AS age_band,
       count(*) AS n_claims, sum(round(amount * 100))::BIGINT AS open_cents
FROM aged LEFT JOIN payers ON upper(payers.id) = upper(payer)
WHERE amount > 0 AND upper(status) IS DISTINCT FROM 'CLOSED'
GROUP BY 1, 2, 3
