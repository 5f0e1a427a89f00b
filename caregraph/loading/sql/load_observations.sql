WITH cleaned AS (
    SELECT line_no, obs_time, upper(encounter) AS encounter,
           coalesce(upper(COLUMNS(['category', 'code', 'description', 'obs_value', 'units'])), 'UNKNOWN')
    FROM observations
),
dictionary AS (SELECT code, coalesce(max(nullif(description, 'UNKNOWN')), 'UNKNOWN') AS entry FROM cleaned
    GROUP BY code)
SELECT encounter, code, entry AS description, category, obs_value, units, obs_time AS observed_at
FROM cleaned JOIN dictionary USING (code)
WHERE encounter IN (SELECT upper(id) FROM encounters)
QUALIFY line_no = max(line_no) OVER (PARTITION BY encounter, code)
