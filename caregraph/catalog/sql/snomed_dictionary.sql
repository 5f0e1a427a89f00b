WITH records AS {{cleaned_records}},
offered(turn, code, description) AS (
    SELECT 1, code, description FROM encounters
    UNION ALL SELECT 2, reasoncode, reasondescription FROM encounters
    UNION ALL SELECT 3, code, NULL FROM {{claim_diagnoses}}
    UNION ALL SELECT 4, code, description FROM records WHERE dataset = 'conditions'
    UNION ALL SELECT 5, code, description FROM records WHERE dataset = 'supplies'
    UNION ALL SELECT 6, code, description FROM records WHERE dataset = 'procedures'
    UNION ALL SELECT 7, reasoncode, reasondescription FROM records WHERE dataset = 'procedures'
    UNION ALL SELECT 8, code, description FROM records WHERE dataset = 'devices'
    UNION ALL SELECT 9, reasoncode, reasondescription FROM records WHERE dataset = 'medications'
    UNION ALL SELECT 10, code, description FROM records WHERE dataset = 'allergies' AND code_system = 'SNOMEDCT'
    UNION ALL SELECT 11, reaction1, description1 FROM records WHERE dataset = 'allergies' AND reaction1 <> -999
    UNION ALL SELECT 11, reaction2, description2 FROM records WHERE dataset = 'allergies' AND reaction2 <> -999
    UNION ALL SELECT 12, procedure_code, NULL FROM records WHERE dataset = 'imaging_studies'
    UNION ALL SELECT 13, bodysite_code, bodysite_description FROM records WHERE dataset = 'imaging_studies'
    UNION ALL SELECT 14, code, description FROM records WHERE dataset = 'careplans'
    UNION ALL SELECT 15, reasoncode, reasondescription FROM records WHERE dataset = 'careplans'
),
offers AS (
    SELECT turn, coalesce(code, -999) AS code, coalesce(max(nullif(upper(description), 'UNKNOWN')), 'UNKNOWN') AS offer
    FROM offered GROUP BY 1, 2
)
SELECT code, coalesce(arg_max(offer, turn) FILTER (turn <= 2 OR offer <> 'UNKNOWN'), 'UNKNOWN') AS description
FROM offers GROUP BY code
