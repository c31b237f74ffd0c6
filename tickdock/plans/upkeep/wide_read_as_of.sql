SELECT request_id, cell_name, arg_min(cell_value, recency) AS cell_value, max(put_at) AS put_at
FROM read_requests JOIN @cell_writes USING (row_key)
WHERE as_of IS NULL OR put_at <= as_of
GROUP BY request_id, cell_name
