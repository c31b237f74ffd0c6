WITH texts AS (
    SELECT 'log' AS source, message FROM @log_rows
    UNION SELECT 'documents', message FROM stored_docs
    UNION SELECT 'files', line_text FROM sink_lines
), put_fields AS (
    SELECT row_key, list_transform(['symbol_id', 'type', 'bid_price', 'ask_price'], lambda field:
        list_filter(cells, lambda cell:
            cell.cell_name = 'cf1:' || field AND cell.cell_value IS NOT NULL)[-1].cell_value) AS put
    FROM cell_puts
), stored AS (
    SELECT 'keyed' AS source, row_key, symbol_id, type, bid_price, ask_price FROM keyed_store
    UNION ALL
    SELECT 'wide', row_key, put[1], put[2], put[3], put[4] FROM put_fields
), candidates AS (
    SELECT source, row_key, symbol_id, type, bid_price, ask_price FROM @parsed_texts
    WHERE kind_of['bid_price'] IN ('integer', 'float')
        AND kind_of['ask_price'] IN ('integer', 'float')
    UNION ALL
    SELECT * FROM stored
    WHERE regexp_full_match(bid_price || ' ' || ask_price || ' ',
                            '(-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)? ){2}')
), priced AS (
    SELECT *, @key_time AS us,
        try_cast(bid_price AS DOUBLE) AS bid, try_cast(ask_price AS DOUBLE) AS ask
    FROM candidates
)
SELECT symbol_id, row_key AS time_exchange, bid AS bid_price, ask AS ask_price,
    bool_or(source = 'log') AS in_log, bool_or(source = 'documents') AS in_documents,
    bool_or(source = 'files') AS in_files, bool_or(source = 'keyed') AS in_keyed,
    bool_or(source = 'wide') AS in_wide
FROM priced
WHERE type = 'quote' AND symbol_id <> '' AND us IS NOT NULL
    AND bid > 0 AND ask > 0 AND isfinite(bid) AND isfinite(ask)
GROUP BY symbol_id, row_key, bid, ask
