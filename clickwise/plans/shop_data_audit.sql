-- Rows checked and failed for each check of the shop tables.
WITH a AS (SELECT * FROM user_visit_action), n AS (SELECT count(*) AS n FROM a)
SELECT 'repeated_action' AS check_name, n AS rows_checked, n - (SELECT count(*) FROM (SELECT DISTINCT * FROM a)) AS rows_failed FROM n
UNION ALL SELECT 'repeated_user', count(*), count(*) - count(DISTINCT user_id) FROM user_info
UNION ALL SELECT 'unknown_user', n, (SELECT count(*) FROM a ANTI JOIN user_info USING (user_id)) FROM n
UNION ALL SELECT 'unknown_city', n, (SELECT count(*) FROM a ANTI JOIN city_info USING (city_id)) FROM n
UNION ALL SELECT 'unknown_product', n,
  (SELECT count(*) FROM a ANTI JOIN product_info p ON p.product_id = a.click_product_id WHERE click_product_id > -1) FROM n
UNION ALL SELECT 'other_day', n, (SELECT count(*) FROM a WHERE date IS DISTINCT FROM substring(action_time, 1, 10)) FROM n
UNION ALL SELECT 'mixed_kind', n, (SELECT count(*) FROM a WHERE
  (coalesce(click_category_id, -1) <> -1)::INT + (order_category_ids IS NOT NULL)::INT + (pay_category_ids IS NOT NULL)::INT >= 2) FROM n
