-- The header and the field types of each delivered file.
SELECT 'encounters.csv' AS file_name,
       'Id,START,STOP,PATIENT,ORGANIZATION,PROVIDER,PAYER,ENCOUNTERCLASS,CODE,DESCRIPTION,'
       || 'BASE_ENCOUNTER_COST,TOTAL_CLAIM_COST,PAYER_COVERAGE,REASONCODE,REASONDESCRIPTION' AS header,
       ['string', 'timestamp', 'timestamp', 'string', 'string', 'string', 'string', 'string', 'bigint', 'string',
        'double', 'double', 'double', 'bigint', 'string'] AS types,
       'Id' AS key_heading
UNION ALL
SELECT 'conditions.csv', 'START,STOP,PATIENT,ENCOUNTER,CODE,DESCRIPTION',
       ['date', 'date', 'string', 'string', 'bigint', 'string'], 'ENCOUNTER'
