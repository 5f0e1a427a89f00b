SELECT line_no, obs_time, upper(patient) AS patient, upper(code) AS code, coalesce(upper(units), 'UNKNOWN') AS units,
       try_cast(obs_value AS DOUBLE) AS measured
FROM observations
WHERE code IS NOT NULL AND regexp_full_match(obs_value, '-?\d{1,18}(\.\d+)?')
