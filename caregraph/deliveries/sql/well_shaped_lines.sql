SELECT line_no, delivery, file_name, map_from_entries(list((column_name, field))) AS fields,
       bool_and(field IS NULL OR list_contains(forms, declared_type)) AS is_sound
FROM {{delivered_fields}}
GROUP BY line_no, delivery, file_name
