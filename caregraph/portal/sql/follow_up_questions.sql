-- Without look-behind, the scan consumes every other word whole, so that no marker is found inside one.
SELECT DISTINCT message_id, generate_subscripts(found, 1)::INT AS seq, unnest(found)[1] AS letter,
       unnest(found)[5:] AS question
FROM (
    SELECT message_id,
           [piece FOR piece IN regexp_extract_all(follow_up, '[abc] - [^\n?]*\?|[\p{L}\p{N}_]+') IF piece LIKE '%?']
               AS found
    FROM chat_messages WHERE sender = 'assistant'
)
