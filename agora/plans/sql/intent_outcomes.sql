WITH steps AS (
  SELECT DISTINCT user_id, product_id, "timestamp" AS t, action_type FROM interactions
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT i.user_id, i.product_id, i.t AS intent_time,
       coalesce(bool_or(o.action_type = 'AIME' AND o.t <= i.t), false) AS liked_before,
       min(o.t) FILTER (o.action_type = 'ACHAT' AND o.t >= i.t) AS purchase_time,
       (epoch_us(min(o.t) FILTER (o.action_type = 'ACHAT' AND o.t >= i.t)) - epoch_us(i.t)) / 1e6 AS seconds_to_purchase
FROM steps i JOIN steps o USING (user_id, product_id)
WHERE i.action_type = 'VOUT'
GROUP BY i.user_id, i.product_id, i.t
