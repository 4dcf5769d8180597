SELECT "timestamp", user_id, user_city, product_id, product_cat, seller_id, action_type, price,
       min(file_name) AS file_name, count(*) AS copies
FROM interactions
GROUP BY "timestamp", user_id, user_city, product_id, product_cat, seller_id, action_type, price
