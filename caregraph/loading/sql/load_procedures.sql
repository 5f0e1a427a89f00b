SELECT encounter, code, start_time, stop_time, arg_max(coalesce(base_cost, 0), line_no) AS base_cost,
       array_to_string(list_sort(list(DISTINCT reasoncode)), ',') AS reason_codes, linked
FROM {{cleaned_records}}
WHERE dataset = 'procedures' AND start_time IS NOT NULL AND stop_time IS NOT NULL
GROUP BY encounter, code, start_time, stop_time, linked
