WITH texts AS (SELECT * FROM stored_docs), documents AS (
    SELECT *, (kind_of['time_exchange'] = 'string' AND row_key <> '') IS TRUE AS timed
    FROM @parsed_texts
)
SELECT min(id) AS id, message, count(*) AS copies FROM documents WHERE timed GROUP BY message
UNION ALL
SELECT id, message, 1 FROM documents WHERE NOT timed
