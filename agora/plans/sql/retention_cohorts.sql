WITH weeks AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) AS week
  FROM interactions WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
), first AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
cohorts AS (SELECT cohort_week, count(*) AS cohort_users FROM first GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_since, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM weeks JOIN first USING (user_id) JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_users
