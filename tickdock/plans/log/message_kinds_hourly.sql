SELECT *, records / sum(records) OVER (PARTITION BY topic, hour_start) AS share
FROM (
    SELECT topic,
        make_timestamptz(epoch_us(date_trunc('hour', make_timestamp(epoch_us(log_time)))))
            AS hour_start,
        coalesce(fault, if(type IN ('quote', 'heartbeat'), type, 'other')) AS kind,
        count(*) AS records,
        coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
    FROM @log_messages
    GROUP BY ALL
)
