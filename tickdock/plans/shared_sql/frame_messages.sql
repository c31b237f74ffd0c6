-- Every frame once, parsed.
WITH texts AS (SELECT DISTINCT *, payload AS message FROM feed_frames)
SELECT *, coalesce(fault IN ('no_value', 'malformed'), false) AS invalid FROM @parsed_texts
