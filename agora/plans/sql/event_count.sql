SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE "timestamp" >= (SELECT max("timestamp") FROM interactions) - INTERVAL 5 MINUTE) AS active_rows
FROM interactions
