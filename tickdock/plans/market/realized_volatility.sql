WITH falls AS (
    SELECT symbol_id, quote_day, max((peak - mid) / peak) AS max_drawdown
    FROM (
        SELECT *, max(mid) OVER (PARTITION BY symbol_id, quote_day ORDER BY row_key) AS peak
        FROM @stored_quotes
    )
    GROUP BY ALL
)
SELECT symbol_id, quote_day, count(change) AS return_count,
    sqrt(sum(change * change)) AS volatility, max_drawdown
FROM falls LEFT JOIN (SELECT * FROM @minute_returns WHERE same_day) USING (symbol_id, quote_day)
GROUP BY ALL
