SELECT encounter, code, coalesce(quantity, -999) AS quantity, started_on AS used_at
FROM {{cleaned_records}}
WHERE dataset = 'supplies' AND linked
QUALIFY line_no = max(line_no) OVER (PARTITION BY encounter, code)
