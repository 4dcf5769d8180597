SELECT product_id, count(DISTINCT price) AS price_count, count(DISTINCT seller_id) AS seller_count,
       min(price) AS min_price, max(price) AS max_price
FROM interactions WHERE product_id IS NOT NULL
GROUP BY product_id HAVING count(DISTINCT price) > 1 OR count(DISTINCT seller_id) > 1
