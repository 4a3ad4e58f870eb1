-- Actions per (category, session) over all actions; a list names each distinct id once.
WITH k AS (
  SELECT session_id, click_category_id, order_category_ids, pay_category_ids,
         CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
              WHEN order_category_ids IS NOT NULL THEN 'order'
              WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS kind
  FROM user_visit_action
), t AS (
  SELECT session_id,
         unnest(list_distinct(CASE kind WHEN 'click' THEN [CAST(click_category_id AS VARCHAR)]
                                        WHEN 'order' THEN string_split(order_category_ids, ',')
                                        ELSE string_split(pay_category_ids, ',') END)) AS category_id
  FROM k WHERE kind IS NOT NULL
)
SELECT category_id, session_id, count(*) AS action_count
FROM t WHERE category_id <> ''
GROUP BY category_id, session_id
