WITH marked AS (
    SELECT symbol_id, us, us - lag(us) OVER (PARTITION BY symbol_id ORDER BY us) AS pause
    FROM @log_quotes
), numbered AS (
    SELECT *, count(*) FILTER (pause > 60000000) OVER (PARTITION BY symbol_id ORDER BY us) AS burst
    FROM marked
)
SELECT symbol_id, make_timestamptz(min(us)) AS first_time, make_timestamptz(max(us)) AS last_time,
    count(*) AS quotes
FROM numbered
GROUP BY symbol_id, burst
