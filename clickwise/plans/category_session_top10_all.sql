-- For every category, its ten sessions with most actions naming it, among actions of users aged 20 to 50.
WITH f AS (
  SELECT v.* FROM user_visit_action v JOIN user_info u ON v.user_id = u.user_id
  WHERE u.age BETWEEN 20 AND 50
), k AS (
  SELECT session_id, click_category_id, order_category_ids, pay_category_ids,
         CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
              WHEN order_category_ids IS NOT NULL THEN 'order'
              WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS kind
  FROM f
), t AS (
  SELECT session_id,
         unnest(list_distinct(CASE kind WHEN 'click' THEN [CAST(click_category_id AS VARCHAR)]
                                        WHEN 'order' THEN string_split(order_category_ids, ',')
                                        ELSE string_split(pay_category_ids, ',') END)) AS category_id
  FROM k WHERE kind IS NOT NULL
), c AS (
  SELECT category_id, session_id, count(*) AS action_count
  FROM t WHERE category_id <> '' GROUP BY category_id, session_id
)
SELECT category_id, session_id, action_count FROM c
QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY action_count DESC, session_id) <= 10
