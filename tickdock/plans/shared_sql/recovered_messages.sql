-- The messages that land once they are taken out of a JSON array or a JSON string.
WITH wrapped AS MATERIALIZED (
    SELECT topic, partition_no, log_offset, message FROM @log_messages WHERE fault = 'not_object'
), unwrapped AS (
    SELECT *, CASE json_type(message)
        WHEN 'ARRAY' THEN json_extract(message, '$[*]')::VARCHAR[]
        WHEN 'VARCHAR' THEN [message ->> '$']
    END AS items
    FROM wrapped
)
SELECT * FROM (
    WITH texts AS (
        SELECT topic, partition_no, log_offset, unnest(items) AS message,
            generate_subscripts(items, 1)::INT AS item_no
        FROM unwrapped
    )
    SELECT * FROM @parsed_texts
)
WHERE reason IS NULL
