WITH places AS {{party_places}}
SELECT own.id, linked.zipcode, own.address, coalesce(upper(org_name), 'UNKNOWN') AS org_name,
       coalesce(upper(phone), 'UNKNOWN') AS phone, coalesce(revenue, -999) AS revenue,
       coalesce(utilization, -999) AS utilization, own.city, own.state
FROM organizations
JOIN places own ON own.dataset = 'organizations' AND own.id = upper(organizations.id)
JOIN (SELECT DISTINCT address, zipcode FROM places WHERE step <= 2) linked ON linked.address = own.address
