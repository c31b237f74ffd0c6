WITH saved AS (
    SELECT consumer, topic, partition_no, arg_max(next_offset, (committed_at, commit_id)) AS saved
    FROM consumer_commits
    GROUP BY ALL
), passed AS (
    SELECT topic, partition_no,
        arg_min(consumer, (saved, consumer)) AS slowest_consumer, min(saved) AS keep_from
    FROM saved s
    GROUP BY topic, partition_no
    HAVING count(*) = (SELECT count(DISTINCT consumer) FROM saved WHERE topic = s.topic)
)
SELECT topic, partition_no, slowest_consumer, keep_from, count(*) AS records,
    count(*) FILTER (log_offset < keep_from) AS removable_records,
    coalesce(sum(octet_length(msg_value)) FILTER (log_offset < keep_from), 0)::BIGINT
        AS removable_bytes
FROM @log_records LEFT JOIN passed USING (topic, partition_no)
GROUP BY ALL
