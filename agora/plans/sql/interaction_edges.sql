WITH active AS (
  SELECT * FROM interactions
  WHERE "timestamp" >= (SELECT max("timestamp") FROM interactions) - INTERVAL 5 MINUTE
)
SELECT user_id AS src, product_id AS dst, action_type AS relationship, price FROM active
