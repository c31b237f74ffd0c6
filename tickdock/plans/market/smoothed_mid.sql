WITH RECURSIVE quotes AS MATERIALIZED (
    SELECT row_key, symbol_id, mid, us,
        row_number() OVER (PARTITION BY symbol_id ORDER BY row_key) AS place
    FROM @stored_quotes
), walk AS (
    SELECT *, mid AS smoothed FROM quotes WHERE place = 1
    UNION ALL
    SELECT quotes.*, pow(0.5, (quotes.us - walk.us) / 6e7) * smoothed
        + (1 - pow(0.5, (quotes.us - walk.us) / 6e7)) * quotes.mid
    FROM walk JOIN quotes ON quotes.symbol_id = walk.symbol_id AND quotes.place = walk.place + 1
)
SELECT row_key, symbol_id, mid, smoothed FROM walk
