-- One row per category id an action names; list tokens split on every comma, empties dropped.
WITH k AS (
  SELECT session_id, user_id, page_id, action_time, click_category_id,
         order_category_ids, pay_category_ids,
         CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
              WHEN order_category_ids IS NOT NULL THEN 'order'
              WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS kind
  FROM user_visit_action
), t AS (
  SELECT session_id, user_id, page_id, action_time, kind,
         unnest(CASE kind WHEN 'click' THEN [CAST(click_category_id AS VARCHAR)]
                          WHEN 'order' THEN string_split(order_category_ids, ',')
                          ELSE string_split(pay_category_ids, ',') END) AS category_id
  FROM k WHERE kind IS NOT NULL
)
SELECT session_id, user_id, page_id, action_time, kind, category_id FROM t WHERE category_id <> ''
