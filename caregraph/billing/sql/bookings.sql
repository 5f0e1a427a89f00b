-- One row per transaction, with its amounts in cents.
SELECT DISTINCT id, upper(claimid) AS claim, upper(patientid) AS account, fromdate,
       if(upper(tx_type) = 'CHARGE', coalesce(round(amount * 100), 0), 0)::BIGINT AS charged,
       coalesce(round(payments * 100), 0)::BIGINT AS paid, coalesce(round(adjustments * 100), 0)::BIGINT AS adjusted
FROM claims_transactions
