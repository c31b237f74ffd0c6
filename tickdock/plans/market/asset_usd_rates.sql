WITH RECURSIVE closes AS (
    SELECT quote_day, symbol_id, base_asset, quote_asset, arg_max(mid, row_key) AS mid
    FROM @stored_quotes WHERE pair IS NOT NULL GROUP BY ALL
), links AS MATERIALIZED (
    SELECT quote_day, symbol_id, base_asset AS asset, quote_asset AS nearer, mid AS rate FROM closes
    UNION ALL
    SELECT quote_day, symbol_id, quote_asset, base_asset, 1 / mid FROM closes
), walks AS (
    SELECT DISTINCT quote_day, 'USD' AS asset, 0 AS hops FROM links
    UNION
    SELECT links.quote_day, links.asset, hops + 1
    FROM walks JOIN links ON links.quote_day = walks.quote_day AND nearer = walks.asset
    WHERE hops < (SELECT count(DISTINCT asset) FROM links)
), distances AS (
    SELECT quote_day, asset, min(hops) AS hops FROM walks GROUP BY ALL
), chosen AS MATERIALIZED (
    SELECT links.*, own.hops
    FROM links JOIN distances own USING (quote_day, asset)
    JOIN distances other
        ON other.quote_day = links.quote_day AND other.asset = nearer AND other.hops = own.hops - 1
    QUALIFY row_number() OVER (PARTITION BY links.quote_day, links.asset ORDER BY symbol_id) = 1
), valued AS (
    SELECT quote_day, asset, hops, symbol_id AS via_symbol, rate AS usd_rate
        FROM chosen WHERE hops = 1
    UNION ALL
    SELECT chosen.quote_day, chosen.asset, chosen.hops, symbol_id, rate * usd_rate
    FROM valued JOIN chosen ON chosen.quote_day = valued.quote_day AND nearer = valued.asset
)
SELECT * FROM valued
