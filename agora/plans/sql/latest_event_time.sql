SELECT max("timestamp") AS latest_time, max("timestamp") - INTERVAL 5 MINUTE AS horizon_start
FROM interactions
