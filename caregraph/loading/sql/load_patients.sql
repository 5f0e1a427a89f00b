WITH named AS (
    SELECT * EXCLUDE (gender) RENAME (zip AS zipcode, lat AS latitude, lon AS longitude),
           CASE gender WHEN 'F' THEN 'FEMALE' WHEN 'M' THEN 'MALE' ELSE 'OTHERWISE' END AS gender
    FROM patients
)
SELECT upper(id) AS id, birthdate, deathdate,
       coalesce(upper(COLUMNS('^(ssn|drivers|passport|name_.*|.*_name|maiden|marital)$')), 'UNKNOWN'),
       coalesce(COLUMNS('^(fips|zipcode|latitude|longitude|healthcare_.*|income)$'), -999),
       coalesce(upper(COLUMNS(['race', 'ethnicity'])), 'UNKNOWN'), gender,
       coalesce(upper(COLUMNS(['address', 'city'])), 'UNKNOWN')
FROM named
