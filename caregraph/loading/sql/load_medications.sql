SELECT encounter, code, payer, filled_start AS start_time, filled_stop AS stop_time,
       arg_max(coalesce(base_cost, 0), line_no) AS base_cost, arg_max(coalesce(totalcost, 0), line_no) AS totalcost,
       arg_max(coalesce(dispenses, -999), line_no) AS dispenses,
       CASE WHEN payer IN (SELECT upper(id) FROM payers)
            THEN arg_max(coalesce(payer_coverage, 0), line_no) END AS payer_coverage,
       array_to_string(list_sort(list(DISTINCT reasoncode)), ',') AS reason_codes, linked
FROM {{cleaned_records}}
WHERE dataset = 'medications'
GROUP BY encounter, code, payer, filled_start, filled_stop, linked
