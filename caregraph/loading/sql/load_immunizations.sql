SELECT encounter, code, coalesce(max(nullif(description, 'UNKNOWN')) OVER (PARTITION BY code), 'UNKNOWN')
       AS description,
       filled_start AS administered_at, coalesce(base_cost, 0) AS base_cost
FROM {{cleaned_records}}
WHERE dataset = 'immunizations'
QUALIFY linked AND line_no = max(line_no) OVER (PARTITION BY encounter, code)
