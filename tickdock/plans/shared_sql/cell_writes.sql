-- The entries of puts that write a cell. The one with recency 1 is the cell's current value.
SELECT row_key, put_at, cell.cell_name, cell.cell_value, row_number() OVER (
    PARTITION BY row_key, cell.cell_name ORDER BY put_at DESC, put_id DESC, entry_no DESC)
        AS recency
FROM (SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1) AS entry_no FROM cell_puts)
WHERE cell.cell_name IS NOT NULL AND cell.cell_value IS NOT NULL
