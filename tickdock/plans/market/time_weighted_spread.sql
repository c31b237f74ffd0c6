WITH stands AS (
    SELECT *, least(lead(us) OVER (PARTITION BY symbol_id ORDER BY row_key), us + 60000000) AS ends,
        hour_us + 3600000000 AS next_hour_us, 10000 * (ask - bid) / mid AS spread
    FROM @stored_quotes
    WHERE bid <= ask
), pieces AS (
    SELECT symbol_id, mid, spread, hour_us, least(ends, next_hour_us) - us AS stood FROM stands
    UNION ALL
    SELECT symbol_id, mid, spread, next_hour_us, ends - next_hour_us FROM stands
)
SELECT symbol_id, make_timestamptz(hour_us) AS hour_start, sum(stood)::BIGINT AS covered_us,
    sum(mid * stood) / sum(stood) AS mean_mid, sum(spread * stood) / sum(stood) AS mean_spread_bps
FROM pieces
WHERE stood > 0
GROUP BY ALL
