WITH cleaned AS (
    SELECT line_no, coalesce(obs_time, '-infinity') AS taken_at, upper(encounter) AS encounter,
           coalesce(upper(COLUMNS(['code', 'obs_value', 'units'])), 'UNKNOWN')
    FROM observations
)
SELECT encounter, code, count(*) AS n_rows, count(DISTINCT (taken_at, obs_value, units)) - 1 AS n_lost,
       arg_max(obs_value, line_no) AS kept_value, arg_max(taken_at, line_no) = max(taken_at) AS kept_is_latest
FROM cleaned
WHERE encounter IN (SELECT upper(id) FROM encounters)
GROUP BY encounter, code
HAVING n_lost > 0
