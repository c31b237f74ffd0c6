WITH rewinds AS (
    SELECT commit_id, consumer, topic, partition_no,
        lag(next_offset) OVER (
            PARTITION BY consumer, topic, partition_no ORDER BY committed_at, commit_id
        ) AS previous_offset,
        next_offset
    FROM consumer_commits
    QUALIFY next_offset < previous_offset
)
SELECT *, (
    SELECT count(DISTINCT log_offset) FROM topic_log l
    WHERE l.topic = r.topic AND l.partition_no = r.partition_no
        AND log_offset >= next_offset AND log_offset < previous_offset
) AS records
FROM rewinds r
