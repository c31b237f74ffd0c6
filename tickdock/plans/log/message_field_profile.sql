WITH objects AS (
    SELECT *, ['time_exchange', 'ask_price', 'ask_size', 'bid_price', 'bid_size', 'symbol_id',
               'sequence', 'type'] AS landed
    FROM @log_messages
    WHERE fault IS NULL
), fields AS (
    SELECT *, unnest(list_distinct(list_concat(landed, map_keys(kind_of))))
        AS field_name FROM objects
)
SELECT make_timestamp(epoch_us(log_time))::DATE AS log_day, field_name,
    coalesce(kind_of[field_name], 'missing') AS json_kind,
    count(*) AS records, min(log_time) AS first_seen, list_contains(landed, field_name) AS is_landed
FROM fields
GROUP BY ALL
