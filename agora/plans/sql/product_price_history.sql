SELECT product_id, seller_id, price, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       count(*) AS events
FROM interactions WHERE product_id IS NOT NULL
GROUP BY product_id, seller_id, price
