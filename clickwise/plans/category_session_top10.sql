-- For each of the ten best categories (users aged 20 to 50), its ten sessions with most actions naming it.
WITH f AS (
  SELECT v.* FROM user_visit_action v JOIN user_info u ON v.user_id = u.user_id
  WHERE u.age BETWEEN 20 AND 50
), k AS (
  SELECT session_id, click_category_id, order_category_ids, pay_category_ids,
         CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
              WHEN order_category_ids IS NOT NULL THEN 'order'
              WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS kind
  FROM f
), ids AS (
  SELECT session_id, kind,
         CASE kind WHEN 'click' THEN [CAST(click_category_id AS VARCHAR)]
                   WHEN 'order' THEN string_split(order_category_ids, ',')
                   ELSE string_split(pay_category_ids, ',') END AS cats
  FROM k WHERE kind IS NOT NULL
), counts AS (
  SELECT category_id,
         count(*) FILTER (WHERE kind = 'click') AS click_count,
         count(*) FILTER (WHERE kind = 'order') AS order_count,
         count(*) FILTER (WHERE kind = 'pay') AS pay_count
  FROM (SELECT kind, unnest(cats) AS category_id FROM ids)
  WHERE category_id <> '' GROUP BY category_id
), top AS (
  SELECT category_id FROM counts
  ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10
), named AS (
  SELECT session_id, unnest(list_distinct(cats)) AS category_id FROM ids
), s AS (
  SELECT category_id, session_id, count(*) AS action_count
  FROM named WHERE category_id <> '' AND category_id IN (SELECT category_id FROM top)
  GROUP BY category_id, session_id
)
SELECT 'default' AS task_id, category_id, session_id, action_count FROM s
QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY action_count DESC, session_id) <= 10
