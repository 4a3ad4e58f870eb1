-- The ten best categories among actions of users aged 20 to 50, stamped with the default task id.
WITH f AS (
  SELECT v.* FROM user_visit_action v JOIN user_info u ON v.user_id = u.user_id
  WHERE u.age BETWEEN 20 AND 50
), k AS (
  SELECT click_category_id, order_category_ids, pay_category_ids,
         CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
              WHEN order_category_ids IS NOT NULL THEN 'order'
              WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS kind
  FROM f
), t AS (
  SELECT kind,
         unnest(CASE kind WHEN 'click' THEN [CAST(click_category_id AS VARCHAR)]
                          WHEN 'order' THEN string_split(order_category_ids, ',')
                          ELSE string_split(pay_category_ids, ',') END) AS category_id
  FROM k WHERE kind IS NOT NULL
), c AS (
  SELECT category_id,
         count(*) FILTER (WHERE kind = 'click') AS click_count,
         count(*) FILTER (WHERE kind = 'order') AS order_count,
         count(*) FILTER (WHERE kind = 'pay') AS pay_count
  FROM t WHERE category_id <> '' GROUP BY category_id
)
SELECT 'default' AS task_id, category_id, click_count, order_count, pay_count
FROM c
ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
LIMIT 10
