WITH visits AS {{load_encounters}},
records AS {{cleaned_records}},
procedures AS {{load_procedures}},
medications AS {{load_medications}},
devices AS {{load_devices}},
allergies AS {{load_allergies}},
studies AS (SELECT * FROM records WHERE dataset = 'imaging_studies'),
careplans AS (SELECT * FROM records WHERE dataset = 'careplans'),
covers AS {{load_payer_transitions}},
core AS {{resume_stopped_load}},
counts(link, n_links) AS (
    SELECT 'Patient ' || unnest(['HAS_RACE Race', 'HAS_ETHNICITY Ethnicity', 'HAS_GENDER Gender',
                                 'HAS_ADDRESS Address', 'LIVES_IN_CITY City']), count(*) FROM patients
    UNION ALL SELECT 'Provider ' || unnest(['HAS_GENDER Gender', 'HAS_ADDRESS Address', 'LIVES_IN_CITY City']), count(*)
              FROM providers
    UNION ALL SELECT 'Payer ' || unnest(['HAS_ADDRESS Address', 'IS_LOCATED_IN_CITY City']), count(*) FROM payers
    UNION ALL SELECT 'Payer IS_HEADQUARTERED_IN_STATE State', count(state) FROM {{load_payers}}
    UNION ALL SELECT 'Organization IS_LOCATED_IN_CITY City', count(*) FROM organizations
    UNION ALL SELECT 'Organization HAS_ADDRESS Address', count(*) FROM {{load_organizations}}
    UNION ALL SELECT concat_ws(' ', src_label, if(src_label = 'Address', 'IS_LOCATED_IN_CITY', 'IS_PART_OF'),
        dst_label),
                     count(*) FROM {{place_hierarchy}} GROUP BY 1
    UNION ALL SELECT unnest(['Patient HAS_PAYER Payer', 'Payer HAS_CUSTOMER Patient']), count(*) FROM covers
    UNION ALL SELECT 'Encounter ' || unnest(['HAS_ENCOUNTER_CLASS EncounterClass', 'HAS_ENCOUNTER_CODE SNOMEDCT',
                                             'HAS_DIAGNOSIS_CODE SNOMEDCT']), count(*) FROM visits
    UNION ALL SELECT link, count(*)
              FROM core JOIN unnest([
                  'Provider BELONGS_TO Organization', 'Patient HAD_ENCOUNTER Encounter', 'Encounter BILLED_TO Payer',
                  'Provider WAS_PROVIDER_FOR_ENCOUNTER Encounter',
                      'Organization WAS_ORGANIZATION_FOR_ENCOUNTER Encounter',
                  'Encounter HAS_CLAIM Claim', 'Payer IS_PAYER_FOR Claim', 'Provider WAS_PROVIDER_FOR Claim'
              ]) AS named(link) ON rel_type = split_part(link, ' ', 2) GROUP BY link
    UNION ALL SELECT 'Claim HAS_DIAGNOSIS_CODE SNOMEDCT', count(*) FROM {{claim_diagnoses}} WHERE code <> -999
    UNION ALL SELECT 'Claim HAS_TRANSACTION ClaimTransaction', count(*) FROM {{load_claim_transactions}} WHERE linked
    UNION ALL SELECT 'Encounter RECORDED_CONDITION SNOMEDCT', count(*) FROM {{load_conditions}}
    UNION ALL SELECT 'Encounter RECORDED_OBSERVATION LOINC', count(*) FROM {{load_observations}}
    UNION ALL SELECT 'Encounter USED_SUPPLY SNOMEDCT', count(*) FROM {{load_supplies}}
    UNION ALL SELECT 'Encounter ADMINISTERED_IMMUNIZATION CVX', count(*) FROM {{load_immunizations}}
    UNION ALL SELECT 'Encounter PERFORMED_PROCEDURE Procedure', count(*) FROM procedures WHERE linked
    UNION ALL SELECT 'Procedure HAS_PROCEDURE_CODE SNOMEDCT', count(*) FROM procedures
    UNION ALL SELECT 'Procedure IS_REASON_FOR_PROCEDURE SNOMEDCT', sum(len(split(reason_codes, ','))) FROM procedures
    UNION ALL SELECT 'Encounter USED_DEVICE Device', count(*) FROM devices WHERE linked
    UNION ALL SELECT 'Device HAS_DEVICE_CODE SNOMEDCT', count(*) FROM devices
    UNION ALL SELECT 'Encounter PRESCRIBED_MEDICINE Medication', count(*) FROM medications WHERE linked
    UNION ALL SELECT 'Medication HAS_MEDICATION_CODE RXNORM', count(*) FROM medications
    UNION ALL SELECT 'Medication IS_REASON_FOR_PRESCRIPTION SNOMEDCT', sum(len(split(reason_codes, ',')))
        FROM medications
    UNION ALL SELECT 'Medication COVERED_BY_PAYER Payer', count(payer_coverage) FROM medications
    UNION ALL SELECT 'Encounter RECORDED_ALLERGY Allergy', count(*) FROM allergies WHERE linked
    UNION ALL SELECT 'Allergy HAS_ALLERGY_CODE ' || code_system, count(*) FROM allergies GROUP BY 1
    UNION ALL SELECT 'Allergy HAS_REACTION_CODE SNOMEDCT',
                     count(DISTINCT (encounter, code, code_system, started_on, stopped_at, reaction))
              FROM records, unnest([reaction1, reaction2]) AS listed(reaction)
              WHERE dataset = 'allergies' AND started_on IS NOT NULL AND reaction <> -999
    UNION ALL SELECT 'Encounter PERFORMED_IMAGING_STUDY ImagingStudy', count(DISTINCT (id, encounter))
              FROM studies WHERE linked
    UNION ALL SELECT 'ImagingStudy HAS_PROCEDURE_CODE SNOMEDCT', count(DISTINCT (id, coalesce(procedure_code, -999)))
              FROM studies
    UNION ALL SELECT 'ImagingStudy HAS_BODYSITE_CODE SNOMEDCT', count(DISTINCT (id, coalesce(bodysite_code, -999)))
              FROM studies
    UNION ALL SELECT 'ImagingStudy HAS_MODALITY_CODE DICOMDCM',
                     count(DISTINCT (id, coalesce(upper(modality_code), 'UNKNOWN'))) FROM studies
    UNION ALL SELECT 'ImagingStudy HAS_SOP_CODE DICOMSOP', count(DISTINCT (id, coalesce(upper(sop_code), 'UNKNOWN')))
              FROM studies
    UNION ALL SELECT 'Encounter IMPLEMENTED_CAREPLAN Careplan', count(DISTINCT (id, encounter)) FROM careplans
        WHERE linked
    UNION ALL SELECT 'Careplan HAS_CAREPLAN_CODE SNOMEDCT', count(DISTINCT (id, code)) FROM careplans
    UNION ALL SELECT 'Careplan IS_REASON_FOR_CAREPLAN SNOMEDCT', count(DISTINCT (id, reasoncode)) FROM careplans
)
SELECT unnest(regexp_extract(link, '(?s)(\w+) (\w+) (.*)', ['src_label', 'rel_type', 'dst_label'])),
       n_links::BIGINT AS n_links
FROM counts WHERE n_links > 0
