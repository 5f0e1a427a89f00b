WITH places AS {{party_places}},
homes AS (SELECT * FROM places WHERE dataset = 'patients')
SELECT homes.id AS patient, homes.city, counties.county, states.state, cities.city AS address_city
FROM homes
JOIN (SELECT DISTINCT city, county FROM homes) counties ON counties.city = homes.city
JOIN (SELECT DISTINCT county, state FROM homes) states ON states.county = counties.county
JOIN (SELECT DISTINCT address, zipcode, city FROM places) cities USING (address, zipcode)
