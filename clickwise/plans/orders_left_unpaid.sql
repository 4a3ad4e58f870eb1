-- Orders of a product without a payment for it by the same user at the same time or later.
WITH a AS (
  SELECT *, CASE WHEN order_category_ids IS NOT NULL THEN 'order' WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS kind
  FROM user_visit_action WHERE click_category_id IS NULL OR click_category_id = -1
), o AS (
  SELECT user_id, action_time, unnest(string_split(order_product_ids, ',')) AS product_id FROM a WHERE kind = 'order'
), p AS (
  SELECT user_id, action_time, unnest(string_split(pay_product_ids, ',')) AS product_id FROM a WHERE kind = 'pay'
), u AS (
  SELECT * FROM o WHERE product_id <> '' AND NOT EXISTS (
    SELECT 1 FROM p WHERE p.user_id = o.user_id AND p.product_id = o.product_id AND p.action_time >= o.action_time)
)
SELECT u.user_id, u.product_id, i.product_name, min(action_time) AS open_since, max(action_time) AS last_ordered
FROM u LEFT JOIN product_info i ON i.product_id::VARCHAR = u.product_id
GROUP BY ALL
