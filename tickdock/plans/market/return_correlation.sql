WITH changes AS @minute_returns
SELECT a.symbol_id AS symbol_a, b.symbol_id AS symbol_b, count(*) AS minutes,
    if(min(a.change) < max(a.change) AND min(b.change) < max(b.change),
        corr(a.change, b.change), NULL)
        AS correlation
FROM changes a JOIN changes b ON a.minute_us = b.minute_us AND a.symbol_id < b.symbol_id
GROUP BY ALL
HAVING count(*) >= 3
