WITH t AS (
  SELECT user_id, "timestamp", action_type,
         lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") AS prev
  FROM interactions WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR "timestamp" >= prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY "timestamp" RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
  FROM t
)
SELECT user_id, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS events,
       count(*) FILTER (WHERE action_type = 'ACHAT') AS purchases,
       count(*) FILTER (WHERE action_type = 'ACHAT') > 0 AS converted
FROM s GROUP BY user_id, n
