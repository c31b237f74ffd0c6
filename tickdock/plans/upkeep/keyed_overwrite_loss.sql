WITH landed AS @quote_topic_landings, fates AS (
    SELECT own.symbol_id, CASE
        WHEN own.recency = 1 THEN 'kept'
        WHEN holder.type = 'quote' AND holder.symbol_id = own.symbol_id THEN 'same'
        ELSE 'other'
    END AS fate
    FROM landed own JOIN landed holder ON own.row_key = holder.row_key AND holder.recency = 1
    WHERE own.type = 'quote' AND own.symbol_id <> ''
)
SELECT symbol_id, count(*) AS quotes,
    count(*) FILTER (fate = 'kept') AS kept,
    count(*) FILTER (fate = 'same') AS lost_to_same,
    count(*) FILTER (fate = 'other') AS lost_to_other,
    lost_to_other / quotes AS loss_share
FROM fates
GROUP BY symbol_id
