WITH active AS (
  SELECT * FROM interactions
  WHERE "timestamp" >= (SELECT max("timestamp") FROM interactions) - INTERVAL 5 MINUTE
)
SELECT count(*) AS total_active_interactions,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, user_city FROM active)) AS active_users_count,
       (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM active)) AS active_sellers_count,
       (SELECT count(*) FROM (SELECT DISTINCT product_id, product_cat FROM active)) AS active_products_count,
       (SELECT count(DISTINCT user_id) FROM active) AS distinct_users
FROM active
