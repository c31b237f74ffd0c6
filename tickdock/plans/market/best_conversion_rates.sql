WITH RECURSIVE closes AS (
    SELECT * FROM @stored_quotes
    WHERE bid <= ask AND pair IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol_id, hour_us ORDER BY row_key DESC) = 1
), trades AS MATERIALIZED (
    SELECT hour_us, given, taken, max(rate) AS rate FROM (
        SELECT hour_us, base_asset AS given, quote_asset AS taken, bid AS rate FROM closes
        UNION ALL
        SELECT hour_us, quote_asset, base_asset, 1 / ask FROM closes
    )
    GROUP BY ALL
), paths AS (
    SELECT hour_us, taken AS asset, rate AS amount, 1 AS steps FROM trades WHERE given = 'USD'
    UNION ALL
    SELECT paths.hour_us, taken, amount * rate, steps + 1
    FROM paths JOIN trades ON trades.hour_us = paths.hour_us AND given = asset
    WHERE steps < 4
)
SELECT make_timestamptz(hour_us) AS hour_start, asset, max(amount) AS best_amount,
    min(steps) AS fewest_trades
FROM paths
GROUP BY ALL
