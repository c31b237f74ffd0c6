WITH saved AS (
    SELECT partition_no, arg_max(next_offset, (committed_at, commit_id)) AS next_offset
    FROM consumer_commits
    WHERE consumer = 'keyed' AND topic = 'crypto-topic'
    GROUP BY partition_no
)
SELECT partition_no, log_offset,
    if(next_offset >= min(log_offset) OVER (PARTITION BY partition_no), 'commit', 'earliest')
        AS started_from,
    message
FROM @log_records LEFT JOIN saved USING (partition_no)
WHERE topic = 'crypto-topic'
QUALIFY next_offset IS NULL OR log_offset >= next_offset
