-- The cleaned place columns of all four kinds of party; step is the load order.
SELECT step, dataset, upper(id) AS id, coalesce(upper(address), 'UNKNOWN') AS address, coalesce(zip, -999) AS zipcode,
       coalesce(upper(city), 'UNKNOWN') AS city, county, state,
       coalesce(lat, -999) AS latitude, coalesce(lon, -999) AS longitude
FROM (
    SELECT 1 AS step, 'patients' AS dataset, id, address, zip, city, coalesce(upper(county), 'UNKNOWN') AS county,
           coalesce(upper(state), 'UNKNOWN') AS state, lat, lon
    FROM patients
    UNION ALL
    SELECT 2, 'organizations', id, address, zip, city, NULL, state_name, lat, lon
    FROM organizations LEFT JOIN {{state_names}} ON state = state_code
    UNION ALL
    SELECT 3, 'providers', id, address, zip, city, NULL, state_name, lat, lon
    FROM providers LEFT JOIN {{state_names}} ON state = state_code
    UNION ALL
    SELECT 4, 'payers', id, address, zip, city, NULL,
           CASE WHEN coalesce(state_headquartered, 'UNKNOWN') = 'UNKNOWN' THEN 'UNKNOWN' ELSE state_name END, NULL, NULL
    FROM payers LEFT JOIN {{state_names}} ON state_headquartered = state_code
)
