WITH readings AS (
    SELECT * FROM {{measurements}}
    WHERE patient IS NOT NULL AND obs_time IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY patient, code, units, obs_time)
)
SELECT patient, code, units, count(*) AS n_readings, max(obs_time) AS latest_time,
       list(measured ORDER BY obs_time DESC)[1] AS latest_value,
           list(measured ORDER BY obs_time DESC)[2] AS previous_value,
       min(measured) AS min_value, max(measured) AS max_value, avg(measured) AS mean_value
FROM readings
GROUP BY patient, code, units
