SELECT topic, make_timestamptz(start_us) AS window_start, count(*) AS records,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    count(fault) AS unreadable,
    count(*) FILTER (type = 'heartbeat') AS heartbeats,
    unreadable * 50 > records AS alert
FROM (
    SELECT *, epoch_us(date_trunc('minute', make_timestamp(epoch_us(log_time))))
        - 60000000 * unnest(range(5)) AS start_us
    FROM @log_messages
)
GROUP BY topic, start_us
