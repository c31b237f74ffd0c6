WITH trades AS (
    SELECT DISTINCT symbol_id, row_key, @key_time AS us,
        try_cast(text_of['price'] AS DOUBLE) AS price, try_cast(text_of['size'] AS DOUBLE) AS size
    FROM @log_messages
    WHERE type = 'trade' AND symbol_id <> ''
        AND kind_of['price'] IN ('integer', 'float') AND kind_of['size'] IN ('integer', 'float')
), matched AS (
    SELECT t.*, arg_max(q.mid, (q.row_key, q.log_offset, q.partition_no, q.topic)) AS mid
    FROM trades t LEFT JOIN @log_quotes q
        ON t.symbol_id = q.symbol_id AND t.us - q.us BETWEEN 0 AND 60000000
    WHERE t.us IS NOT NULL AND price > 0 AND size > 0 AND isfinite(price) AND isfinite(size)
    GROUP BY ALL
)
SELECT symbol_id, make_timestamp(us)::DATE AS trade_day, count(*) AS trades, sum(size) AS volume,
    sum(size * price) / sum(size) AS vwap, count(mid) AS matched,
    sum(size * (20000 * abs(price - mid) / mid)) / sum(size) FILTER (mid IS NOT NULL)
        AS effective_spread_bps
FROM matched
GROUP BY ALL
