-- One row per field of a well-shaped line, with the types whose form it has.
WITH shaped AS (
    SELECT line_no, delivery, file_name, split(header, ',') AS headings, types,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS raw_fields
    FROM export_lines JOIN {{delivered_files}} USING (file_name)
    WHERE line_text <> header AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+')
),
listed AS (
    SELECT line_no, delivery, file_name, unnest(headings) AS column_name, unnest(types) AS declared_type,
           unnest(raw_fields) AS raw
    FROM shaped WHERE len(raw_fields) = len(headings)
),
unquoted AS (SELECT *, nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '') AS field FROM listed)
SELECT *, [
    CASE WHEN regexp_full_match(field, '-?\d{1,18}') THEN 'bigint' END,
    CASE WHEN regexp_full_match(field, '-?\d{1,18}(\.\d+)?') THEN 'double' END,
    CASE WHEN regexp_full_match(field, '\d{4}-\d\d-\d\d') AND year(try_cast(field AS DATE)) > 0 THEN 'date' END,
    CASE WHEN regexp_full_match(field, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
          AND year(try_cast(field[:10] AS DATE)) > 0 THEN 'timestamp' END,
    'string'
] AS forms
FROM unquoted
