WITH distances AS (
    SELECT upper(p.id) AS patient, upper(o.id) AS organization,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(o.lat - p.lat) / 2), 2)
               + cos(radians(p.lat)) * cos(radians(o.lat)) * pow(sin(radians(o.lon - p.lon) / 2), 2)))) AS distance_km
    FROM patients p, organizations o
    WHERE abs(p.lat) <= 90 AND abs(p.lon) <= 180 AND abs(o.lat) <= 90 AND abs(o.lon) <= 180
),
visits AS (SELECT patient, organization, count(*) AS n_encounters FROM {{distinct_encounters}} GROUP BY ALL)
SELECT patient, row_number() OVER (PARTITION BY patient ORDER BY round(distance_km, 9), organization)::INT AS place,
       organization, distance_km, coalesce(n_encounters, 0) AS n_encounters
FROM distances LEFT JOIN visits USING (patient, organization)
QUALIFY place <= 3
