WITH t AS (
  SELECT date_trunc('minute', timezone('UTC', "timestamp")) AS m, action_type
  FROM interactions WHERE "timestamp" IS NOT NULL
), counts AS (
  SELECT m - to_minutes(CAST(r.i AS BIGINT)) AS ws, m + to_minutes(CAST(5 - r.i AS BIGINT)) AS we,
         action_type, count(*) AS event_count
  FROM t, range(5) r(i)
  GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY ws DESC, action_type ASC NULLS LAST) AS INTEGER) AS rank,
       timezone('UTC', ws) AS window_start, timezone('UTC', we) AS window_end, action_type, event_count
FROM counts
ORDER BY rank
LIMIT 5
