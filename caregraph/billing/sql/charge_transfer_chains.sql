-- Walking down from the origins never enters a cycle.
WITH RECURSIVE parents AS (
    SELECT chargeid, min(transferoutid) AS parent
    FROM claims_transactions
    WHERE upper(tx_type) = 'TRANSFERIN' AND chargeid IS NOT NULL AND transferoutid IS NOT NULL
    GROUP BY chargeid
),
traced(chargeid, origin_chargeid, hops) AS (
    SELECT chargeid, parent, 1::BIGINT FROM parents WHERE parent NOT IN (SELECT chargeid FROM parents)
    UNION ALL
    SELECT parents.chargeid, origin_chargeid, hops + 1 FROM traced JOIN parents ON parent = traced.chargeid
)
SELECT chargeid, origin_chargeid, hops,
       coalesce(origin_chargeid IN (SELECT chargeid FROM claims_transactions WHERE upper(tx_type) = 'CHARGE'),
                false) AS origin_found
FROM parents LEFT JOIN traced USING (chargeid)
