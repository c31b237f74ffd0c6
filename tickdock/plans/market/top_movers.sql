WITH moves AS (
    SELECT quote_day, symbol_id,
        arg_min(mid, row_key) AS open_mid, arg_max(mid, row_key) AS close_mid,
        (close_mid - open_mid) / open_mid AS relative_change
    FROM @stored_quotes
    GROUP BY quote_day, symbol_id
    HAVING count(*) >= 2
)
SELECT quote_day,
    (row_number() OVER (PARTITION BY quote_day ORDER BY abs(relative_change) DESC, symbol_id))::INT
        AS place,
    symbol_id, open_mid, close_mid, relative_change
FROM moves
QUALIFY place <= 10
