SELECT product_id, action_type, count(*) AS event_count FROM interactions GROUP BY product_id, action_type
