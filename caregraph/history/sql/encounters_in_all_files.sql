SELECT encounter FROM {{encounter_file_coverage}} WHERE file_count = 10 AND encounter IS NOT NULL
