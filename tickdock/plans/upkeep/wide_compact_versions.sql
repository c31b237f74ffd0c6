SELECT row_key, cell_name,
    (row_number() OVER (PARTITION BY row_key, cell_name ORDER BY put_at DESC))::INT AS version_no,
    put_at, cell_value
FROM (
    SELECT row_key, cell_name, put_at, arg_min(cell_value, recency) AS cell_value
    FROM @cell_writes GROUP BY ALL
)
QUALIFY version_no <= 3
