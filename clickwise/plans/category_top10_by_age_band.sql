-- Per ten-year age band of the acting users, the ten best categories.
WITH k AS (
  SELECT u.age - u.age % 10 AS band_start, click_category_id, order_category_ids, pay_category_ids,
         CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
              WHEN order_category_ids IS NOT NULL THEN 'order'
              WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS kind
  FROM user_visit_action v JOIN user_info u ON v.user_id = u.user_id
), t AS (
  SELECT band_start, kind,
         unnest(CASE kind WHEN 'click' THEN [CAST(click_category_id AS VARCHAR)]
                          WHEN 'order' THEN string_split(order_category_ids, ',')
                          ELSE string_split(pay_category_ids, ',') END) AS category_id
  FROM k WHERE kind IS NOT NULL
), c AS (
  SELECT band_start, category_id,
         count(*) FILTER (WHERE kind = 'click') AS click_count,
         count(*) FILTER (WHERE kind = 'order') AS order_count,
         count(*) FILTER (WHERE kind = 'pay') AS pay_count
  FROM t WHERE category_id <> '' GROUP BY band_start, category_id
)
SELECT CAST(band_start AS BIGINT) AS band_start, category_id, click_count, order_count, pay_count
FROM c
QUALIFY row_number() OVER (PARTITION BY band_start
          ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) <= 10
