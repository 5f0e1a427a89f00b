WITH places AS {{party_places}},
links(src_label, src, dst_label, dst) AS (
    SELECT 'Address', address || '|' || zipcode, 'City', city FROM places
    UNION SELECT 'City', city, 'State', state FROM places WHERE state IS NOT NULL
    UNION SELECT 'City', city, 'County', county FROM places WHERE dataset = 'patients'
    UNION SELECT 'County', county, 'State', state FROM places WHERE dataset = 'patients'
)
SELECT *, count(*) OVER (PARTITION BY src_label, src, dst_label) AS n_parents FROM links
