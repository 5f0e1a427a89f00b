SELECT id, arg_max(filled_start, line_no) AS conducted_at,
       arg_max(coalesce(upper(series_uid), 'UNKNOWN'), line_no) AS series_uid,
       arg_max(coalesce(upper(instance_uid), 'UNKNOWN'), line_no) AS instance_uid,
       array_to_string(list_sort(list(DISTINCT coalesce(procedure_code, -999))), ',') AS procedure_codes,
       array_to_string(list_sort(list(DISTINCT coalesce(bodysite_code, -999))), ',') AS bodysite_codes,
       array_to_string(list_sort(list(DISTINCT coalesce(upper(modality_code), 'UNKNOWN'))), ',') AS modality_codes,
       array_to_string(list_sort(list(DISTINCT coalesce(upper(sop_code), 'UNKNOWN'))), ',') AS sop_codes,
       coalesce(string_agg(DISTINCT encounter, ',' ORDER BY encounter) FILTER (linked), '') AS encounter_ids
FROM {{cleaned_records}}
WHERE dataset = 'imaging_studies'
GROUP BY id
