SELECT product_id, user_id, count(*) AS purchases, min("timestamp") AS first_purchase, max("timestamp") AS last_purchase,
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 AS seconds_between
FROM (
  SELECT DISTINCT product_id, user_id, "timestamp" FROM interactions
  WHERE action_type = 'ACHAT' AND product_id IS NOT NULL AND user_id IS NOT NULL AND "timestamp" IS NOT NULL
)
GROUP BY ALL HAVING count(*) >= 2
