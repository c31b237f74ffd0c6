SELECT quote_day, ['venue_pair', 'venue', 'pair', 'total'][grouping(venue, pair) + 1] AS grain,
    coalesce(venue, '*') AS venue, coalesce(pair, '*') AS pair,
    count(*) AS quotes, count(DISTINCT symbol_id) AS symbols,
    median(10000 * (ask - bid) / mid) AS median_spread_bps
FROM (SELECT * REPLACE (coalesce(venue, '?') AS venue, coalesce(pair, '?') AS pair)
    FROM @stored_quotes)
GROUP BY quote_day, CUBE (venue, pair)
