SELECT city, count(*) AS person_count FROM people GROUP BY city
