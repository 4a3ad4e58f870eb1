-- Every buyer's last payment, payments and paid items, each scored by the share of buyers below it.
WITH b AS (
  SELECT user_id, max(action_time) AS last_paid, count(*) AS payments,
         coalesce(sum(len(list_filter(string_split(pay_product_ids, ','), lambda t: t <> ''))), 0)::BIGINT AS items
  FROM user_visit_action
  WHERE (click_category_id IS NULL OR click_category_id = -1)
    AND order_category_ids IS NULL AND pay_category_ids IS NOT NULL
  GROUP BY user_id
)
SELECT user_id, last_paid, payments, items,
       (1 + 5 * (rank() OVER (ORDER BY last_paid) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY payments) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY items) - 1) // count(*) OVER ())::INT AS volume_score
FROM b
