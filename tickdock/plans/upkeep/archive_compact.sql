SELECT regexp_extract(file_path, '(?s)/(.{0,10})', 1) AS folder_day,
    row_number() OVER (PARTITION BY folder_day ORDER BY file_path, line_no) AS day_line_no,
    line_text
FROM sink_lines
WHERE NOT ends_with(file_path, '.inprogress')
