WITH landed AS (
    SELECT row_key, 'cf1:' || field AS cell_name, arg_min(cell_value, recency) AS cell_value
    FROM @quote_topic_landings
    UNPIVOT (cell_value FOR field
        IN (ask_price, ask_size, bid_price, bid_size, symbol_id, sequence, type))
    GROUP BY ALL
), put AS (
    SELECT row_key, cell_name, cell_value FROM @cell_writes WHERE recency = 1
)
SELECT *, 'put' AS origin FROM put
UNION ALL
SELECT *, 'log' FROM landed ANTI JOIN put USING (row_key, cell_name)
