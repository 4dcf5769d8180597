WITH t AS (
  SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS h, action_type
  FROM interactions WHERE "timestamp" IS NOT NULL
)
SELECT timezone('UTC', h) AS window_start, timezone('UTC', h + INTERVAL 1 HOUR) AS window_end,
       action_type, count(*) AS event_count
FROM t
GROUP BY ALL
