WITH versions AS MATERIALIZED (SELECT *, delivery || ' ' || id AS version FROM {{encounter_versions}}),
views AS MATERIALIZED (
    -- The view of a table in which every version is an encounter of its own.
    WITH encounters AS (SELECT * EXCLUDE (delivery, version) REPLACE (version AS id) FROM versions)
    SELECT encounter AS version, struct_pack(*COLUMNS(* EXCLUDE (encounter))) AS shown FROM {{patient_graph_view}}
),
steps AS (
    SELECT delivery, id, shown, lag(shown) OVER (PARTITION BY id ORDER BY delivery) AS earlier
    FROM versions LEFT JOIN views USING (version)
)
SELECT delivery, id AS encounter,
       CASE WHEN earlier IS NULL THEN 'added' WHEN shown IS NULL THEN 'removed'
            WHEN shown.patient <> earlier.patient THEN 'moved' ELSE 'changed' END AS change_kind,
       unnest(coalesce(shown, earlier))
FROM steps
WHERE delivery > 0 AND shown IS DISTINCT FROM earlier
