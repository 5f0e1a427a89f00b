SELECT address, zipcode,
       last(latitude ORDER BY step, id) FILTER (step < 4) AS latitude,
       last(longitude ORDER BY step, id) FILTER (step < 4) AS longitude,
       arg_max(dataset, step) AS last_writer
FROM {{party_places}}
GROUP BY address, zipcode
