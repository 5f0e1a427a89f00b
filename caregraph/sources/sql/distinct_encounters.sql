-- One row per encounter, with ids and class in upper case.
SELECT DISTINCT upper(id) AS encounter, upper(COLUMNS(['patient', 'organization', 'provider', 'payer',
       'encounterclass'])),
       start_time, stop_time, code, reasoncode, total_claim_cost, payer_coverage
FROM encounters
