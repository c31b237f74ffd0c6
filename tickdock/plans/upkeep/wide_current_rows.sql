SELECT row_key,
    max(cell_value) FILTER (cell_name = 'cf1:ask_price') AS ask_price,
    max(cell_value) FILTER (cell_name = 'cf1:ask_size') AS ask_size,
    max(cell_value) FILTER (cell_name = 'cf1:bid_price') AS bid_price,
    max(cell_value) FILTER (cell_name = 'cf1:bid_size') AS bid_size,
    max(cell_value) FILTER (cell_name = 'cf1:symbol_id') AS symbol_id,
    max(cell_value) FILTER (cell_name = 'cf1:sequence') AS sequence,
    max(cell_value) FILTER (cell_name = 'cf1:type') AS type,
    count(*) FILTER (NOT regexp_full_match(
        cell_name, 'cf1:((ask|bid)_(price|size)|symbol_id|sequence|type)')) AS other_cells,
    max(put_at) AS last_put_at
FROM @cell_writes
WHERE recency = 1
GROUP BY row_key
