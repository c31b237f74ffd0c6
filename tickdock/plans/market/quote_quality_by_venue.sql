SELECT coalesce(venue, '?') AS venue, count(*) AS quotes,
    count(*) FILTER (us IS NULL) AS bad_time,
    count(*) FILTER (coalesce(bid_price, '') IN ('', 'None')
        OR coalesce(ask_price, '') IN ('', 'None'))
        AS absent_price,
    count(*) FILTER (bid_price NOT IN ('', 'None') AND (bid > 0) IS NOT TRUE
                  OR ask_price NOT IN ('', 'None') AND (ask > 0) IS NOT TRUE) AS bad_price,
    count(*) FILTER ((bid_amount > 0 AND ask_amount > 0) IS NOT TRUE) AS bad_size,
    count(*) FILTER (ask > 0 AND bid > ask) AS crossed,
    count(*) FILTER (ask > 0 AND bid = ask) AS locked
FROM @stored_quote_rows LEFT JOIN market_symbols USING (symbol_id)
GROUP BY ALL
