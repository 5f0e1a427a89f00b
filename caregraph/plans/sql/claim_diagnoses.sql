-- Each claim's distinct diagnosis codes; -999 stands for anything but a 64-bit integer.
SELECT DISTINCT upper(id) AS claim,
       coalesce(CASE WHEN regexp_full_match(text, ' *[+-]?[0-9]+ *') THEN try_cast(text AS BIGINT) END, -999) AS code
FROM (
    SELECT id, unnest([diagnosis1, diagnosis2, diagnosis3, diagnosis4,
                       diagnosis5, diagnosis6, diagnosis7, diagnosis8]) AS text
    FROM claims
)
