SELECT DISTINCT upper(id) AS id, upper(claimid) AS claimid, chargeid, upper(tx_type) AS tx_type, amount,
       upper(pay_method) AS pay_method, fromdate, todate, upper(placeofservice) AS placeofservice, procedurecode, units,
       departmentid, upper(notes) AS notes, unitamount, transferoutid, upper(transfertype) AS transfertype, payments,
       adjustments, transfers, outstanding, upper(linenote) AS linenote, feescheduleid,
       coalesce(upper(claimid) IN (SELECT upper(id) FROM claims), false) AS linked
FROM claims_transactions
