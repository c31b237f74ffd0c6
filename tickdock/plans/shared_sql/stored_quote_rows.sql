-- The keyed rows of type quote, with their time and those of their numbers that are finite.
SELECT *, @key_time AS us,
    numbers[1] AS bid, numbers[2] AS ask, numbers[3] AS bid_amount, numbers[4] AS ask_amount
FROM (
    SELECT *, list_transform([bid_price, ask_price, bid_size, ask_size], lambda spelled: CASE
        WHEN regexp_full_match(spelled, '-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?')
            AND isfinite(try_cast(spelled AS DOUBLE)) THEN spelled::DOUBLE
    END) AS numbers
    FROM keyed_store
    WHERE type = 'quote'
)
