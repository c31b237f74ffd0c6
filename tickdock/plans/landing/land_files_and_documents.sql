WITH kept AS (SELECT message FROM @log_records WHERE topic = 'crypto-topic' AND message IS NOT NULL)
SELECT target, body, count(*) AS copies
FROM (
    SELECT 'document' AS target, message AS body FROM kept
    UNION ALL
    SELECT 'file', unnest(regexp_split_to_array(message || chr(10), '\r\n|\r|\n')[:-2]) FROM kept
)
GROUP BY ALL
