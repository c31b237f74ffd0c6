SELECT symbol_id, make_timestamptz(grid_us) AS grid_time, arg_max(mid, row_key) AS mid,
    min(grid_us - us) AS age_us
FROM (SELECT *, minute_us + 60000000 * unnest(range(16)) AS grid_us FROM @stored_quotes)
WHERE grid_us - us BETWEEN 0 AND 15 * 60000000 - 1
GROUP BY ALL
