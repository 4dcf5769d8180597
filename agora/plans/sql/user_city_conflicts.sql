SELECT user_id, count(DISTINCT user_city) AS city_count, count(*) AS events
FROM interactions WHERE user_id IS NOT NULL
GROUP BY user_id HAVING count(DISTINCT user_city) >= 2
