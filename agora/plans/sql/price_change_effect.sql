-- Daily demand for an offer before and after each change of its price.
WITH events AS (
    SELECT DISTINCT timestamp, user_id, user_city, product_id, product_cat, seller_id, action_type, price
    FROM interactions
    WHERE timestamp IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL
),
bounds AS (SELECT min(timestamp) AS first_time, max(timestamp) AS last_time FROM interactions),
prices AS (
    SELECT product_id, seller_id, timestamp, max(price) AS price
    FROM events
    WHERE price > 0 AND isfinite(price)
    GROUP BY ALL
),
compared AS (
    SELECT *, lag(price) OVER (PARTITION BY product_id, seller_id ORDER BY timestamp) AS old_price FROM prices
),
changes AS (
    SELECT product_id, seller_id, timestamp AS change_time, old_price, price AS new_price,
        coalesce(lag(timestamp) OVER offer, first_time) AS since,
        lead(timestamp) OVER offer AS until,
        last_time
    FROM compared, bounds
    WHERE price <> old_price
    WINDOW offer AS (PARTITION BY product_id, seller_id ORDER BY timestamp)
),
counted AS (
    SELECT c.product_id, c.seller_id, c.change_time, c.old_price, c.new_price,
        (epoch_us(c.change_time) - epoch_us(c.since)) / 86400e6 AS days_before,
        (epoch_us(coalesce(c.until, c.last_time)) - epoch_us(c.change_time)) / 86400e6 AS days_after,
        count(*) FILTER (e.action_type = 'AIME' AND e.timestamp < c.change_time) AS lb,
        count(*) FILTER (e.action_type = 'AIME' AND e.timestamp >= c.change_time) AS la,
        count(*) FILTER (e.action_type = 'VOUT' AND e.timestamp < c.change_time) AS ib,
        count(*) FILTER (e.action_type = 'VOUT' AND e.timestamp >= c.change_time) AS ia,
        count(*) FILTER (e.action_type = 'ACHAT' AND e.timestamp < c.change_time) AS pb,
        count(*) FILTER (e.action_type = 'ACHAT' AND e.timestamp >= c.change_time) AS pa
    FROM changes c
    JOIN events e ON e.product_id = c.product_id AND e.seller_id = c.seller_id
        AND e.timestamp >= c.since AND (c.until IS NULL OR e.timestamp < c.until)
    GROUP BY ALL
)
SELECT product_id, seller_id, change_time, old_price, new_price, days_before, days_after,
    lb / nullif(days_before, 0) AS likes_before, la / nullif(days_after, 0) AS likes_after,
    ib / nullif(days_before, 0) AS intents_before, ia / nullif(days_after, 0) AS intents_after,
    pb / nullif(days_before, 0) AS purchases_before, pa / nullif(days_after, 0) AS purchases_after
FROM counted
