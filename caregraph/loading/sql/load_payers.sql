SELECT place.id, coalesce(upper(COLUMNS(['payer_name', 'ownership', 'phone'])), 'UNKNOWN'),
       coalesce(COLUMNS('covered|revenue|unique_customers|qols_avg|member_months'), -999),
       place.address, place.zipcode, place.city, place.state
FROM payers
JOIN {{party_places}} place ON place.dataset = 'payers' AND place.id = upper(payers.id)
