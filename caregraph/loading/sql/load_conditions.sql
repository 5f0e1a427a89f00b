SELECT encounter, code, started_on, stopped_on
FROM {{cleaned_records}}
WHERE dataset = 'conditions' AND linked
QUALIFY line_no = max(line_no) OVER (PARTITION BY encounter, code)
