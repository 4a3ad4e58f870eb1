-- Sessions by the page they begin on, and how many see one page only, order or pay.
WITH a AS (
  SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS place,
         click_category_id IS NULL OR click_category_id = -1 AS no_click
  FROM user_visit_action
), s AS (
  SELECT session_id, max(page_id) FILTER (place = 1) AS landing_page, count(DISTINCT page_id) = 1 AS bounced,
         bool_or(no_click AND order_category_ids IS NOT NULL) AS ordered,
         bool_or(no_click AND order_category_ids IS NULL AND pay_category_ids IS NOT NULL) AS paid
  FROM a GROUP BY session_id
)
SELECT landing_page, count(*) AS sessions, count(*) FILTER (bounced) AS bounced,
       count(*) FILTER (ordered) AS ordered, count(*) FILTER (paid) AS paid
FROM s GROUP BY landing_page
