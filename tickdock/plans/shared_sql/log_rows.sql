-- Every row of the log, with its value as text. Each broken UTF-8 sequence becomes U+FFFD.
SELECT *, coalesce(
    try(decode(msg_value)),
    array_to_string(list_transform(
        regexp_extract_all(hex(msg_value),
            '(?:C[2-9A-F]|D.)(?:[89AB].)?'
            || '|(?:E0[AB].|ED[89].|E[1-9A-CEF][89AB].)(?:[89AB].)?'
            || '|(?:F0[9AB].|F[123][89AB].|F48.)(?:[89AB].){0,2}|..'),
        lambda bytes: decode(unhex(
            if(regexp_full_match(bytes, '[0-7].|[CD]...|E.{5}|F.{7}'), bytes, 'EFBFBD')))), '')
) AS message
FROM topic_log
