WITH documents(table_name, document) AS (
    SELECT 'patients', to_json(t) FROM patients t
    UNION ALL SELECT 'organizations', to_json(t) FROM organizations t
    UNION ALL SELECT 'providers', to_json(t) FROM providers t
    UNION ALL SELECT 'payers', to_json(t) FROM payers t
    UNION ALL SELECT 'encounters', to_json(t) FROM encounters t
    UNION ALL SELECT 'claims', to_json(t) FROM claims t
    UNION ALL SELECT 'observations', to_json(t) FROM observations t
    UNION ALL SELECT 'payer_transitions', to_json(t) FROM payer_transitions t
),
cells AS (
    SELECT table_name, true AS is_row, unnest(json_keys(document)) AS column_name, unnest(document ->> '$.*') AS cell
    FROM documents
)
SELECT table_name, column_name, count(is_row) AS n_rows, count(is_row) - count(cell) AS n_null,
       count(*) FILTER (regexp_full_match(cell, ' *')) AS n_blank,
       count(*) FILTER (CASE WHEN data_type = 'VARCHAR' THEN upper(cell) = 'UNKNOWN'
                             WHEN data_type LIKE 'TIMESTAMP%' THEN cell::TIMESTAMPTZ = '1900-01-01 00:00:00+00'
                             ELSE try_cast(cell AS DOUBLE) = -999 END) AS n_sentinel
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('patients', 'organizations', 'providers', 'payers', 'encounters', 'claims', 'observations',
                     'payer_transitions')
GROUP BY table_name, column_name
