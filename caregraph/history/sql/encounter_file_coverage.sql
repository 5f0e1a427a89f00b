SELECT encounter, count(DISTINCT dataset) AS file_count
FROM {{clinical_events}}
GROUP BY encounter
ORDER BY file_count DESC
