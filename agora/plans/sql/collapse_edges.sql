WITH active AS (
  SELECT * FROM interactions
  WHERE "timestamp" >= (SELECT max("timestamp") FROM interactions) - INTERVAL 5 MINUTE
), gedges AS (
  SELECT user_id AS src, product_id AS dst, action_type AS relationship, price FROM active
  UNION ALL SELECT DISTINCT seller_id, product_id, 'PROPOSE', price FROM active
)
SELECT src, dst, relationship, max(price) AS price, count(*) AS edge_count
FROM gedges GROUP BY src, dst, relationship
