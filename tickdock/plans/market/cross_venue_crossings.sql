WITH closes AS (
    SELECT *, minute_us // 10000000 + (us - minute_us) // 10000000 AS slot
    FROM @stored_quotes
    WHERE bid <= ask AND pair IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol_id, slot ORDER BY row_key DESC) = 1
), crossed AS (
    SELECT pair, slot, 10000 * (max(bid) - min(ask)) / min(ask) AS edge,
        slot - row_number() OVER (PARTITION BY pair ORDER BY slot) AS episode
    FROM closes
    GROUP BY pair, slot
    HAVING max(bid) > min(ask)
)
SELECT pair, make_timestamptz(min(slot) * 10000000) AS started_at,
    make_timestamptz((max(slot) + 1) * 10000000) AS ended_at, max(edge) AS max_edge_bps
FROM crossed
GROUP BY pair, episode
