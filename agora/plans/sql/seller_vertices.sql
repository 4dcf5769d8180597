WITH active AS (
  SELECT * FROM interactions
  WHERE "timestamp" >= (SELECT max("timestamp") FROM interactions) - INTERVAL 5 MINUTE
)
SELECT DISTINCT seller_id AS id, 'Seller' AS type, 'Vendeur' AS label FROM active
