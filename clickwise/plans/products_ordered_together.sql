-- Pairs of products in the same order, with the orders that hold both and each of them.
WITH o AS (
  SELECT row_number() OVER () AS id, order_product_ids FROM user_visit_action
  WHERE (click_category_id IS NULL OR click_category_id = -1) AND order_category_ids IS NOT NULL
), p AS (
  SELECT DISTINCT id, product FROM (
    SELECT id, unnest(string_split(order_product_ids, ',')) AS product FROM o) WHERE product <> ''
), n AS (
  SELECT product, count(*) AS orders FROM p GROUP BY product
), b AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_both
  FROM p a JOIN p b ON a.id = b.id AND a.product < b.product GROUP BY ALL
)
SELECT product_a, product_b, orders_both, x.orders AS orders_a, y.orders AS orders_b
FROM b JOIN n x ON x.product = product_a JOIN n y ON y.product = product_b
