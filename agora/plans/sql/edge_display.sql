WITH active AS (
  SELECT * FROM interactions
  WHERE "timestamp" >= (SELECT max("timestamp") FROM interactions) - INTERVAL 5 MINUTE
), gedges AS (
  SELECT user_id AS src, product_id AS dst, action_type AS relationship, price FROM active
  UNION ALL SELECT DISTINCT seller_id, product_id, 'PROPOSE', price FROM active
), ce AS (
  SELECT src, dst, relationship, max(price) AS price FROM gedges GROUP BY src, dst, relationship
)
SELECT src, dst, relationship,
       coalesce(src, 'null') || '_' || coalesce(dst, 'null') || '_' || coalesce(relationship, 'null') AS edge_key,
       CASE relationship
         WHEN 'AIME' THEN 'aime'
         WHEN 'VOUT' THEN 'vouloir acheter'
         WHEN 'ACHAT' THEN CASE WHEN price IS NULL THEN 'achat'
                                ELSE 'achat (' || regexp_replace(CAST(price AS VARCHAR), '\.0$', '') || ' €)' END
         WHEN 'PROPOSE' THEN 'propose'
         ELSE '' END AS caption,
       CASE relationship WHEN 'VOUT' THEN 2.2 WHEN 'ACHAT' THEN 3.5 ELSE 1.3 END::DOUBLE AS weight
FROM ce
