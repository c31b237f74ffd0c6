SELECT topic, symbol_id, count(*) AS quotes,
    count(*) FILTER (lateness > 0) AS late,
    count(*) FILTER (lateness > 1000000) AS late_over_second,
    count(*) FILTER (lateness > 60000000) AS late_over_minute,
    max(lateness) AS max_late_us
FROM (
    SELECT *, max(us) OVER (
        PARTITION BY topic, symbol_id ORDER BY log_time, log_offset, partition_no) - us AS lateness
    FROM @timed_log_quotes
    WHERE symbol_id <> ''
)
GROUP BY ALL
