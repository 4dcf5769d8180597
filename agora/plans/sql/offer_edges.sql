WITH active AS (
  SELECT * FROM interactions
  WHERE "timestamp" >= (SELECT max("timestamp") FROM interactions) - INTERVAL 5 MINUTE
)
SELECT DISTINCT seller_id AS src, product_id AS dst, 'PROPOSE' AS relationship, price FROM active
