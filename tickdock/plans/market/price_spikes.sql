SELECT row_key, symbol_id, mid, median(mid) OVER recent AS baseline, mid / baseline AS ratio
FROM @stored_quotes
WINDOW recent AS (PARTITION BY symbol_id ORDER BY row_key ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent >= 5 AND (ratio > 1.1 OR ratio < 0.9)
