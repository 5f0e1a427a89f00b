WITH RECURSIVE papers AS (
    SELECT upper(id) AS patient, unnest([1, 2, 3]) AS kind, upper(unnest([ssn, drivers, passport])) AS paper
           FROM patients
),
ties AS (
    SELECT DISTINCT a.patient AS one, b.patient AS other
    FROM papers a JOIN papers b USING (kind, paper) WHERE regexp_matches(paper, '[1-9]')
),
reached(patient, member) AS (
    SELECT upper(id), upper(id) FROM patients
    UNION SELECT patient, other FROM reached JOIN ties ON one = member
)
SELECT patient, min(member) AS person, count(*) AS n_registrations FROM reached GROUP BY patient
