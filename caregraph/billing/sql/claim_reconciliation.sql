WITH stated AS (
    SELECT DISTINCT upper(id) AS claim,
           (coalesce(round(outstanding1 * 100), 0) + coalesce(round(outstanding2 * 100), 0)
            + coalesce(round(outstandingp * 100), 0))::BIGINT AS stated_cents
    FROM claims
),
ledger AS (
    SELECT claim, sum(charged - paid - adjusted)::BIGINT AS ledger_cents
    FROM {{bookings}} WHERE claim IS NOT NULL GROUP BY claim
)
SELECT claim, stated_cents, ledger_cents,
       CASE WHEN stated_cents IS NULL THEN 'no_claim' WHEN ledger_cents IS NULL THEN 'no_transactions'
            WHEN stated_cents = ledger_cents THEN 'agrees' ELSE 'differs' END AS verdict
FROM stated FULL JOIN ledger USING (claim)
