WITH holders AS (
    SELECT id, message, NULL AS insert_id FROM stored_docs
    UNION ALL
    SELECT id, arg_min(message, insert_id), min(insert_id)
    FROM doc_inserts ANTI JOIN stored_docs USING (id)
    GROUP BY id
)
SELECT own.insert_id, own.id, CASE
        WHEN coalesce(own.id, '') = '' THEN 'bad_id'
        WHEN own.insert_id = holders.insert_id THEN 'inserted'
        WHEN own.message = holders.message THEN 'repeat'
        ELSE 'conflict'
    END AS outcome,
    holders.message AS stored_message
FROM doc_inserts own LEFT JOIN holders ON own.id = holders.id AND own.id <> ''
