WITH added AS (
    SELECT *, lower(hex(concat_ws('/', topic, partition_no, log_offset))) AS digits,
        (SELECT max(length(id)) - 3 FROM stored_docs WHERE starts_with(id, 'msg_')) AS least_digits
    FROM @log_records
    WHERE topic = 'crypto-topic' AND message IS NOT NULL
)
SELECT 'stored:' || id AS origin, id, message FROM stored_docs
UNION ALL
SELECT 'log:' || partition_no || '/' || log_offset,
    'msg_' || lpad(digits, greatest(length(digits), least_digits)::INT, '0'), message
FROM added
