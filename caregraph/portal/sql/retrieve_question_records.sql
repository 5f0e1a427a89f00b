WITH records AS (
    SELECT dataset, code, upper(encounter) AS encounter,
           regexp_extract_all(upper(description), '[\p{L}0-9]+') AS words
    FROM clinical_records WHERE dataset IN ('conditions', 'medications') AND code IS NOT NULL
),
terms AS (
    SELECT DISTINCT dataset, code, if(dataset = 'conditions', array_to_string(words, ' '), words[1]) AS term
    FROM records WHERE term NOT IN ('', 'UNKNOWN')
),
questions AS (
    SELECT DISTINCT message_id, upper(patient) AS patient,
           ' ' || array_to_string(regexp_extract_all(upper(message), '[\p{L}0-9]+'), ' ') || ' ' AS spaced
    FROM chat_messages WHERE sender = 'user' AND upper(patient) IN (SELECT upper(id) FROM patients)
),
named AS (
    SELECT DISTINCT message_id, dataset, code, patient FROM questions JOIN terms ON contains(spaced, ' ' || term || ' ')
),
had AS (
    SELECT DISTINCT patient, dataset, records.code, encounter, start_time
    FROM records JOIN {{distinct_encounters}} USING (encounter)
)
SELECT message_id, dataset, code, patient, count(encounter) AS n_encounters,
       first(encounter ORDER BY start_time DESC NULLS LAST, encounter) AS last_encounter, max(start_time) AS last_at
FROM named LEFT JOIN had USING (patient, dataset, code)
GROUP BY message_id, dataset, code, patient
