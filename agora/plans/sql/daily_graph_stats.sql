WITH t AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, *
  FROM interactions WHERE "timestamp" IS NOT NULL
)
SELECT d.day, d.interactions, u.n AS active_users_count, s.n AS active_sellers_count,
       p.n AS active_products_count, d.distinct_users
FROM (SELECT day, count(*) AS interactions, count(DISTINCT user_id) AS distinct_users FROM t GROUP BY day) d
JOIN (SELECT day, count(*) AS n FROM (SELECT DISTINCT day, user_id, user_city FROM t) GROUP BY day) u USING (day)
JOIN (SELECT day, count(*) AS n FROM (SELECT DISTINCT day, seller_id FROM t) GROUP BY day) s USING (day)
JOIN (SELECT day, count(*) AS n FROM (SELECT DISTINCT day, product_id, product_cat FROM t) GROUP BY day) p USING (day)
