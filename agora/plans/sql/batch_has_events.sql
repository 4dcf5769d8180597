SELECT file_name, count(*) AS rows, count("timestamp") AS timed_rows, count("timestamp") > 0 AS has_events
FROM interactions GROUP BY file_name
