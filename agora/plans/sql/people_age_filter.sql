SELECT name, age, city FROM people WHERE age > 20 + 10 AND true
