-- Each distinct action with a valid time once, with typed times and id lists.
WITH a AS (
  SELECT DISTINCT *, CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                          THEN TRY_CAST(action_time AS TIMESTAMP) END AS instant
  FROM user_visit_action
)
SELECT instant::DATE AS action_date, date, instant AS action_time, user_id, session_id, page_id, search_keyword,
  nullif(click_category_id, -1) AS click_category_id, nullif(click_product_id, -1) AS click_product_id,
  COLUMNS(['order_category_ids', 'order_product_ids', 'pay_category_ids', 'pay_product_ids']), city_id
FROM (
  SELECT * REPLACE (
    list_filter(list_transform(string_split(order_category_ids, ','), lambda t: CASE WHEN regexp_full_match(trim(t, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(t, ' ') AS BIGINT) END), lambda x: x IS NOT NULL) AS order_category_ids,
    list_filter(list_transform(string_split(order_product_ids, ','), lambda t: CASE WHEN regexp_full_match(trim(t, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(t, ' ') AS BIGINT) END), lambda x: x IS NOT NULL) AS order_product_ids,
    list_filter(list_transform(string_split(pay_category_ids, ','), lambda t: CASE WHEN regexp_full_match(trim(t, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(t, ' ') AS BIGINT) END), lambda x: x IS NOT NULL) AS pay_category_ids,
    list_filter(list_transform(string_split(pay_product_ids, ','), lambda t: CASE WHEN regexp_full_match(trim(t, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(t, ' ') AS BIGINT) END), lambda x: x IS NOT NULL) AS pay_product_ids)
  FROM a WHERE instant IS NOT NULL)
