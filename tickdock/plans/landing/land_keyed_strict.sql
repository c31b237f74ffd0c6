WITH records AS (
    SELECT *, min(log_offset) FILTER (reason IS NOT NULL) OVER (PARTITION BY partition_no) AS halt
    FROM @log_messages
    WHERE topic = 'crypto-topic'
)
SELECT partition_no, halt AS failed_offset, max(reason) FILTER (log_offset = halt) AS reason,
    count(*) FILTER (halt IS NULL OR log_offset < halt) AS landed,
    count(DISTINCT row_key) FILTER (halt IS NULL OR log_offset < halt) AS row_keys,
    count(*) FILTER (log_offset >= halt) AS held_back
FROM records
GROUP BY partition_no, halt
