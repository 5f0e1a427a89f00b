WITH patients AS (
    SELECT * FROM main.patients
    WHERE upper(first_name) <> 'UNKNOWN' AND upper(last_name) <> 'UNKNOWN' AND upper(id) NOT IN (
        SELECT upper(patient) FROM chat_messages
        WHERE sender = 'user' AND patient IS NOT NULL AND contains(lower(message), 'close my account')
    )
)
SELECT * FROM {{patient_login_lookup}}
