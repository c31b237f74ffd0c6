-- The microseconds of the outer row's key, if that is a real and exactly shaped exchange time.
SELECT epoch_us(try_cast(row_key[:26] AS TIMESTAMP))
WHERE regexp_full_match(row_key, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{7}Z')
    AND row_key[:4] <> '0000'
