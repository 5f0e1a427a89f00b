WITH allergies AS (
    SELECT *, CASE WHEN regexp_full_match(stop_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                   THEN try_cast(stop_text || '+00' AS TIMESTAMPTZ) END AS stopped_at
    FROM clinical_records WHERE dataset = 'allergies' AND upper(code_system) = 'RXNORM'
)
SELECT upper(m.patient) AS patient, m.code, m.start_time AS prescribed_at, min(a.start_time) AS allergy_since,
       coalesce(bool_or(upper(a.severity1) = 'SEVERE' OR upper(a.severity2) = 'SEVERE'), false) AS severe
FROM clinical_records m
JOIN allergies a ON upper(a.patient) = upper(m.patient) AND a.code = m.code
WHERE m.dataset = 'medications' AND a.start_time <= m.start_time AND m.start_time < coalesce(stopped_at, 'infinity')
GROUP BY 1, 2, 3
