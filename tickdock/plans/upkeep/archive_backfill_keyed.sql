WITH texts AS (
    SELECT *, line_text AS message FROM sink_lines WHERE NOT ends_with(file_path, '.inprogress')
)
SELECT row_key, ask_price, ask_size, bid_price, bid_size, symbol_id, sequence, type
FROM @parsed_texts
WHERE reason IS NULL AND row_key NOT IN (SELECT row_key FROM keyed_store)
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY file_path DESC, line_no DESC) = 1
