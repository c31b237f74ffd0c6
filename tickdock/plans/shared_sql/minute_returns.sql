-- Each symbol's log return in the minutes that directly follow another with quotes.
WITH closes AS (
    SELECT symbol_id, quote_day, minute_us, arg_max(mid, row_key) AS mid
    FROM @stored_quotes GROUP BY ALL
)
SELECT now.symbol_id, now.quote_day, now.minute_us, ln(now.mid / before.mid) AS change,
    now.quote_day = before.quote_day AS same_day
FROM closes now JOIN closes before
    ON now.symbol_id = before.symbol_id AND now.minute_us = before.minute_us + 60000000
