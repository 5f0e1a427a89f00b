-- DuckDB's levenshtein counts bytes, so the characters of each pair are first mapped to single bytes.
WITH named AS (
    SELECT upper(id) AS id, birthdate, zip,
           regexp_extract_all(trim(upper(first_name), ' ') || ' ' || trim(upper(last_name), ' '), '(?s).') AS letters
    FROM patients
),
pairs AS (
    SELECT a.id AS patient_a, b.id AS patient_b, a.letters AS one, b.letters AS other,
           list_distinct(a.letters || b.letters) AS alphabet, coalesce(a.zip = b.zip AND a.zip <> 0, false) AS same_zip
    FROM named a JOIN named b ON a.birthdate = b.birthdate AND a.id < b.id
)
SELECT patient_a, patient_b,
       levenshtein(array_to_string([chr(list_position(alphabet, letter)) FOR letter IN one], ''),
                   array_to_string([chr(list_position(alphabet, letter)) FOR letter IN other], ''))::INT AS distance,
       same_zip
FROM pairs
WHERE one IS NOT NULL AND other IS NOT NULL AND distance <= 2
