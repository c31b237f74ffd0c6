-- The rows of the caller's "texts", with what their "message" is and what it would land as.
WITH judged AS MATERIALIZED (
    SELECT message, CASE
        WHEN NOT json_valid(message) THEN 'malformed'
        WHEN regexp_matches(regexp_replace(message, '"([^"\\]|\\.)*"', '""', 'g'),
                            '(?i)nan|inf|,\s*[\]}]') THEN 'malformed'
        WHEN json_type(message) <> 'OBJECT' THEN 'not_object'
    END AS fault
    FROM (SELECT DISTINCT message FROM texts WHERE message IS NOT NULL)
), last_values AS (
    SELECT message, key, arg_max(value::VARCHAR, id) AS written
    FROM (SELECT message FROM judged WHERE fault IS NULL), json_each(message)
    GROUP BY message, key
), kinds AS (
    SELECT *, CASE
        WHEN written = 'null' THEN 'null'
        WHEN written IN ('true', 'false') THEN 'boolean'
        WHEN written[1] = '"' THEN 'string'
        WHEN written[1] = '[' THEN 'array'
        WHEN written[1] = '{' THEN 'object'
        WHEN regexp_full_match(written, '-?\d+') THEN 'integer'
        ELSE 'float'
    END AS kind
    FROM last_values
), objects AS (
    SELECT message, map_from_entries(list((key, kind))) AS kind_of,
        map_from_entries(list((key, CASE kind
        WHEN 'null' THEN 'None'
        WHEN 'boolean' THEN if(written = 'true', 'True', 'False')
        WHEN 'string' THEN written ->> '$'
        WHEN 'float' THEN written::DOUBLE::VARCHAR
        ELSE written
    END))) AS text_of
    FROM kinds
    GROUP BY message
)
SELECT texts.*, kind_of, text_of,
    if(message IS NULL, 'no_value', judged.fault) AS fault,
    CASE
        WHEN message IS NULL THEN 'no_value'
        WHEN judged.fault IS NOT NULL THEN judged.fault
        WHEN kind_of['time_exchange'] <> 'string' OR text_of['time_exchange'] = '' THEN 'bad_key'
        WHEN kind_of['symbol_id'] NOT IN ('null', 'string') THEN 'bad_type'
        WHEN kind_of['type'] NOT IN ('null', 'string') THEN 'bad_type'
    END AS reason,
    coalesce(text_of['time_exchange'], 'default_row_key') AS row_key,
    coalesce(text_of['ask_price'], '') AS ask_price,
    coalesce(text_of['ask_size'], '') AS ask_size,
    coalesce(text_of['bid_price'], '') AS bid_price,
    coalesce(text_of['bid_size'], '') AS bid_size,
    CASE coalesce(kind_of['symbol_id'], '') WHEN '' THEN ''
        WHEN 'string' THEN text_of['symbol_id'] END AS symbol_id,
    coalesce(text_of['sequence'], '') AS sequence,
    CASE coalesce(kind_of['type'], '') WHEN '' THEN ''
        WHEN 'string' THEN text_of['type'] END AS type
FROM texts LEFT JOIN judged USING (message) LEFT JOIN objects USING (message)
