SELECT symbol_id, make_timestamptz(epoch_us(date_trunc('minute', make_timestamp(us)))) AS bar_start,
    first(mid ORDER BY row_key, log_offset, partition_no, topic) AS open_mid,
    max(mid) AS high_mid, min(mid) AS low_mid,
    last(mid ORDER BY row_key, log_offset, partition_no, topic) AS close_mid,
    count(*) AS quotes
FROM @log_quotes
GROUP BY ALL
