SELECT DISTINCT message_id, patient, if(asked = '', 'process_query', 'encounter_summary') AS route,
       nullif(asked, '') AS encounter_id
FROM (SELECT *, regexp_extract(coalesce(message, ''), 'Encounter Summary = ''([0-9a-fA-F-]+)''', 1) AS asked
      FROM chat_messages WHERE sender = 'user')
