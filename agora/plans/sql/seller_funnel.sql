SELECT seller_id,
       count(*) FILTER (WHERE action_type = 'AIME') AS likes,
       count(*) FILTER (WHERE action_type = 'VOUT') AS intents,
       count(*) FILTER (WHERE action_type = 'ACHAT') AS purchases,
       count(*) FILTER (WHERE action_type IS NULL OR action_type NOT IN ('AIME', 'VOUT', 'ACHAT')) AS other_actions,
       count(DISTINCT product_id) AS products,
       sum(price) FILTER (WHERE action_type = 'ACHAT') AS sales_value
FROM interactions
GROUP BY seller_id
