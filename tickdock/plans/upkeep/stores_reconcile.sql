WITH texts AS (SELECT message FROM stored_docs), documents AS (
    SELECT row_key, count(*) AS documents FROM @parsed_texts
    WHERE fault IS NULL AND reason IS DISTINCT FROM 'bad_key'
    GROUP BY row_key
), differences AS (
    SELECT stored.row_key,
        count(*) FILTER (stored_value IS DISTINCT FROM cell_value)::INT AS differing
    FROM keyed_store UNPIVOT INCLUDE NULLS (stored_value FOR field IN (
        ask_price, ask_size, bid_price, bid_size, symbol_id, sequence, type)) stored
    LEFT JOIN @cell_writes cells
        ON stored.row_key = cells.row_key AND cell_name = 'cf1:' || field AND recency = 1
    GROUP BY stored.row_key
), all_keys AS (
    SELECT row_key FROM keyed_store UNION SELECT row_key FROM cell_puts
        UNION SELECT row_key FROM documents
), presence AS (
    SELECT row_key, row_key IN (SELECT row_key FROM keyed_store) AS in_keyed,
        row_key IN (SELECT row_key FROM cell_puts) AS in_wide
    FROM all_keys
)
SELECT presence.*, coalesce(documents, 0) AS documents,
    if(in_wide, differing, NULL) AS differing_cells
FROM presence LEFT JOIN documents USING (row_key) LEFT JOIN differences USING (row_key)
