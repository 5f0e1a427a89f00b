SELECT DISTINCT encounter, code, udi, filled_start AS start_time, filled_stop AS stop_time, linked
FROM {{cleaned_records}}
WHERE dataset = 'devices'
