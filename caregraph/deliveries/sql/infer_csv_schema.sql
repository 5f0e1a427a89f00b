SELECT delivery, file_name, column_name, count(field) AS n_values, count(*) - count(field) AS n_nulls,
       CASE WHEN count(field) = 0 THEN 'string'
            WHEN count(forms[1]) = count(field) THEN 'bigint'
            WHEN count(forms[2]) = count(field) THEN 'double'
            WHEN count(forms[3]) = count(field) THEN 'date'
            WHEN count(forms[4]) = count(field) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       inferred_type <> declared_type AS drifted
FROM {{delivered_fields}}
GROUP BY delivery, file_name, column_name, declared_type
