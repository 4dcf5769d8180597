WITH c AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, product_cat,
         count(*) FILTER (WHERE action_type = 'AIME') AS likes,
         count(*) FILTER (WHERE action_type = 'VOUT') AS intents,
         count(*) FILTER (WHERE action_type = 'ACHAT') AS purchases
  FROM interactions WHERE "timestamp" IS NOT NULL
  GROUP BY 1, 2
)
SELECT day, product_cat, likes, intents, purchases,
       CASE WHEN likes > 0 THEN intents / likes END AS intent_rate,
       CASE WHEN intents > 0 THEN purchases / intents END AS purchase_rate
FROM c
