WITH records AS (SELECT * FROM @log_messages WHERE topic = 'crypto-topic'),
landed AS (SELECT * FROM records WHERE reason IS NULL),
entries AS (
    SELECT 'keyed' AS target, arg_max(partition_no, (log_offset, partition_no)) AS partition_no
    FROM landed GROUP BY row_key
    UNION ALL
    SELECT 'wide', arg_max(partition_no, (log_offset, partition_no))
    FROM landed
    UNPIVOT (cell FOR field
        IN (ask_price, ask_size, bid_price, bid_size, symbol_id, sequence, type))
    GROUP BY row_key, field
    UNION ALL
    SELECT 'documents', partition_no FROM records WHERE message IS NOT NULL
), seen AS (
    SELECT target, partition_no, count(*) AS records_read,
        count(*) FILTER (if(target = 'documents', message IS NULL, reason IS NOT NULL)) AS rejected
    FROM (SELECT *, unnest(['keyed', 'wide', 'documents']) AS target FROM records)
    GROUP BY ALL
)
SELECT seen.*, coalesce(held, 0) AS entries
FROM seen LEFT JOIN (SELECT *, count(*) AS held FROM entries GROUP BY ALL)
    USING (target, partition_no)
