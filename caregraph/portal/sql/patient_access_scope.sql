WITH visits AS {{registered_encounters}},
bills AS (SELECT patient, upper(id) AS claim FROM visits JOIN claims ON upper(appointmentid) = encounter)
SELECT upper(id) AS patient, 'Patient' AS node_label, upper(id) AS node_id FROM patients
UNION SELECT patient, 'Encounter', encounter FROM visits
UNION SELECT patient, 'Claim', claim FROM bills
UNION SELECT patient, 'ClaimTransaction', upper(id) FROM bills JOIN claims_transactions ON upper(claimid) = claim
UNION SELECT visits.patient, if(dataset = 'careplans', 'Careplan', 'ImagingStudy'), upper(id)
      FROM visits JOIN clinical_records records ON upper(records.encounter) = visits.encounter
      WHERE dataset IN ('careplans', 'imaging_studies') AND id IS NOT NULL
UNION SELECT patient, 'Provider', provider FROM visits WHERE provider IN (SELECT upper(id) FROM providers)
UNION SELECT patient, 'Organization', organization FROM visits
    WHERE organization IN (SELECT upper(id) FROM organizations)
UNION SELECT patient, 'Payer', payer FROM visits WHERE payer IN (SELECT upper(id) FROM payers)
UNION SELECT upper(patient), 'Payer', upper(insurer)
      FROM payer_transitions, unnest([payer, secondary_payer]) AS named(insurer)
      WHERE upper(patient) IN (SELECT upper(id) FROM patients) AND upper(insurer) IN (SELECT upper(id) FROM payers)
