-- What each delivery, the export as 0 included, says last of an encounter.
SELECT * EXCLUDE (line_no) REPLACE (upper(id) AS id)
FROM (SELECT 0::BIGINT AS line_no, 0::BIGINT AS delivery, * FROM encounters UNION ALL FROM {{sound_encounters}})
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY upper(id), delivery ORDER BY line_no DESC) = 1
