SELECT line_text, count(*) FILTER (filed) AS in_files, count(*) FILTER (NOT filed) AS in_documents
FROM (
    SELECT line_text, true AS filed FROM sink_lines WHERE NOT ends_with(file_path, '.inprogress')
    UNION ALL
    SELECT unnest(regexp_split_to_array(message || chr(10), '\r\n|\r|\n')[:-2]), false
    FROM stored_docs
)
GROUP BY line_text
HAVING in_files <> in_documents
