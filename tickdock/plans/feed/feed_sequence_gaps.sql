WITH quotes AS (
    SELECT session_id, frame_no, symbol_id, try_cast(sequence AS BIGINT) AS number
    FROM @frame_messages
    WHERE type = 'quote' AND kind_of['symbol_id'] = 'string' AND kind_of['sequence'] = 'integer'
), paired AS (
    SELECT *, lag(number) OVER (PARTITION BY session_id, symbol_id ORDER BY frame_no) AS previous
    FROM quotes
    WHERE number >= 0
)
SELECT session_id, frame_no, symbol_id, previous AS prev_sequence, number AS sequence,
    CASE WHEN number > previous THEN 'gap' WHEN number = previous THEN 'repeat' ELSE 'backward' END
        AS kind,
    if(number > previous, number - previous - 1, 0) AS skipped
FROM paired
WHERE number::HUGEINT <> previous::HUGEINT + 1
