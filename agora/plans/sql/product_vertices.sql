WITH active AS (
  SELECT * FROM interactions
  WHERE "timestamp" >= (SELECT max("timestamp") FROM interactions) - INTERVAL 5 MINUTE
)
SELECT DISTINCT product_id AS id, 'Product' AS type, product_cat AS label FROM active
