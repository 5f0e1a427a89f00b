SELECT * FROM {{distinct_encounters}} WHERE patient IN (SELECT upper(id) FROM patients)
