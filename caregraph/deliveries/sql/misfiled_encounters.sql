WITH held AS MATERIALIZED (SELECT * FROM {{encounter_link_history}} WHERE rel_type = 'HAD_ENCOUNTER'),
requests AS (SELECT patient, encounter, count(*) AS n_requests FROM {{authorize_summary_requests}} GROUP BY ALL)
SELECT ended.encounter, ended.from_delivery, ended.to_delivery, ended.party AS former_patient,
       present.party AS current_patient, coalesce(n_requests, 0) AS n_summary_requests
FROM held ended
LEFT JOIN held present ON present.encounter = ended.encounter AND present.to_delivery IS NULL
LEFT JOIN requests ON requests.encounter = ended.encounter AND requests.patient = ended.party
WHERE ended.to_delivery IS NOT NULL AND ended.party IS DISTINCT FROM present.party
