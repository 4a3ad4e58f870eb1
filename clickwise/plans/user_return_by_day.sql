-- Of the users first seen on each day, how many are active on that and each later day.
WITH d AS (
  SELECT DISTINCT user_id, date AS active_date FROM user_visit_action
), f AS (
  SELECT user_id, min(date) AS first_date FROM user_visit_action GROUP BY user_id
), s AS (
  SELECT first_date, count(*) AS cohort_users FROM f GROUP BY first_date
), c AS (
  SELECT first_date, active_date, count(*) AS users
  FROM d JOIN f USING (user_id) GROUP BY first_date, active_date
), j AS (
  SELECT *, (users * 10000) // cohort_users AS q, (users * 10000) % cohort_users AS r
  FROM c JOIN s USING (first_date)
), p AS (
  SELECT *, q + CASE WHEN 2 * r > cohort_users OR (2 * r = cohort_users AND q % 2 = 1)
                     THEN 1 ELSE 0 END AS h
  FROM j
)
SELECT first_date, active_date, users, cohort_users,
       printf('%d.%02d%%', h // 100, h % 100) AS return_rate
FROM p
