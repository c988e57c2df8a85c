SELECT listener_id,
       row_number() OVER (
           PARTITION BY listener_id ORDER BY landed_at, object_key, item_index) - 1 AS item_no,
       raw_played_at, item ->> '$.context.type' AS context_type,
       coalesce(item::VARCHAR, 'null') AS item
FROM ${batch_items}
