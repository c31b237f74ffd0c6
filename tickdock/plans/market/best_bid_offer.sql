WITH quotes AS (SELECT * FROM @stored_quotes WHERE pair IS NOT NULL), books AS (
    SELECT own.row_key, own.pair, other.bid, other.ask, other.venue
    FROM quotes own JOIN quotes other
        ON own.pair = other.pair AND other.row_key <= own.row_key AND other.us >= own.us - 60000000
    QUALIFY row_number()
        OVER (PARTITION BY own.row_key, other.symbol_id ORDER BY other.row_key DESC) = 1
)
SELECT row_key, pair, count(*)::INT AS symbols,
    max(bid) AS best_bid, first(venue ORDER BY bid DESC, venue) AS bid_venue,
    min(ask) AS best_ask, first(venue ORDER BY ask, venue) AS ask_venue
FROM books
GROUP BY row_key, pair
