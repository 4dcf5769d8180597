WITH sold AS (
  SELECT DISTINCT "timestamp", user_id, user_city, product_id, product_cat, seller_id, price FROM interactions
  WHERE action_type = 'ACHAT' AND "timestamp" IS NOT NULL
), per_seller AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, product_cat, seller_id, count(*) AS purchases,
         sum(CASE WHEN price > 0 AND isfinite(price) THEN price ELSE 0 END) AS purchase_value
  FROM sold GROUP BY ALL
)
SELECT *, purchases / sum(purchases) OVER market AS purchase_share,
       purchase_value / nullif(sum(purchase_value) OVER market, 0) AS value_share
FROM per_seller WINDOW market AS (PARTITION BY day, product_cat)
