WITH active AS (
  SELECT * FROM interactions
  WHERE "timestamp" >= (SELECT max("timestamp") FROM interactions) - INTERVAL 5 MINUTE
)
SELECT DISTINCT user_id AS id, 'User' AS type, 'Acheteur (' || user_city || ')' AS label FROM active
