SELECT id, last(started_on ORDER BY line_no) AS started_on, last(stopped_on ORDER BY line_no) AS stopped_on,
       array_to_string(list_sort(list(DISTINCT code)), ',') AS plan_codes,
       array_to_string(list_sort(list(DISTINCT reasoncode)), ',') AS reason_codes,
       coalesce(string_agg(DISTINCT encounter, ',' ORDER BY encounter) FILTER (linked), '') AS encounter_ids
FROM {{cleaned_records}}
WHERE dataset = 'careplans'
GROUP BY id
