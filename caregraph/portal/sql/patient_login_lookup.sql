WITH attempts AS (
    SELECT DISTINCT message_id, first_name AS given, last_name AS surname,
           CASE WHEN coalesce(first_name, '') = '' OR coalesce(last_name, '') = '' THEN 'missing'
                WHEN NOT regexp_full_match(first_name || last_name, '\p{L}+') THEN 'invalid' END AS fault
    FROM chat_messages WHERE sender = 'login'
),
counted AS (
    SELECT attempts.*, count(id) AS n_matches, min(upper(id)) AS found
    FROM attempts
    LEFT JOIN patients ON fault IS NULL AND upper(first_name) = upper(given) AND upper(last_name) = upper(surname)
    GROUP BY ALL
)
SELECT message_id,
       coalesce(fault, CASE n_matches WHEN 0 THEN 'no_match' WHEN 1 THEN 'matched' ELSE 'ambiguous' END) AS outcome,
       n_matches, CASE WHEN n_matches = 1 THEN found END AS patient,
       CASE WHEN n_matches = 1
            THEN upper(given[1]) || lower(given[2:]) || ' ' || upper(surname[1]) || lower(surname[2:]) END
                AS display_name
FROM counted
