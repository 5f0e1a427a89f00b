SELECT delivery, file_name,
       CASE WHEN coalesce(line_text, '') = '' THEN 'empty'
            WHEN line_text = header THEN 'header'
            WHEN fields IS NULL THEN 'bad_shape'
            WHEN NOT is_sound THEN 'bad_value'
            WHEN fields[key_heading] IS NULL THEN 'no_key'
            ELSE 'ok' END AS verdict,
       count(*) AS n_lines, min(line_no) AS first_line_no
FROM export_lines
LEFT JOIN {{delivered_files}} USING (file_name)
LEFT JOIN {{well_shaped_lines}} USING (line_no, delivery, file_name)
GROUP BY ALL
