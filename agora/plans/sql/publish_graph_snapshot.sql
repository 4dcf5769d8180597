WITH active AS (
  SELECT * FROM interactions
  WHERE "timestamp" >= (SELECT max("timestamp") FROM interactions) - INTERVAL 5 MINUTE
)
SELECT CAST(0 AS BIGINT) AS batch_id, count(*) AS total_active_interactions,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, user_city FROM active)) AS active_users_count,
       (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM active)) AS active_sellers_count,
       (SELECT count(*) FROM (SELECT DISTINCT product_id, product_cat FROM active)) AS active_products_count,
       (SELECT count(*) FROM (
          SELECT user_id, 'User', 'Acheteur (' || user_city || ')' FROM active
          UNION SELECT seller_id, 'Seller', 'Vendeur' FROM active
          UNION SELECT product_id, 'Product', product_cat FROM active)) AS vertex_rows,
       count(*) + (SELECT count(*) FROM (SELECT DISTINCT seller_id, product_id, price FROM active)) AS edge_rows
FROM active
HAVING count(*) > 0
