WITH allergies AS (
    SELECT *, dense_rank() OVER (ORDER BY encounter, code, code_system, started_on, stopped_at) AS node
    FROM {{cleaned_records}}
    WHERE dataset = 'allergies' AND start_time IS NOT NULL
),
kept AS (
    SELECT *
    FROM (SELECT node, line_no, 1 AS slot, reaction1 AS reaction, severity1 AS severity FROM allergies
          UNION ALL
          SELECT node, line_no, 2, reaction2, severity2 FROM allergies)
    WHERE reaction <> -999
    QUALIFY row_number() OVER (PARTITION BY node, reaction ORDER BY slot DESC, line_no DESC) = 1
),
lists AS (
    SELECT node, string_agg(reaction || ':' || coalesce(upper(severity), 'UNKNOWN'), ',' ORDER BY reaction) AS entries
    FROM kept GROUP BY node
)
SELECT DISTINCT encounter, code, code_system, started_on, stopped_at, coalesce(entries, '') AS reactions, linked
FROM allergies LEFT JOIN lists USING (node)
