-- Consecutive flow-page steps within each session, ordered by time then page id.
WITH k AS (
  SELECT session_id, action_time, page_id FROM user_visit_action
  WHERE page_id IN (1, 2, 3, 4, 5, 6, 7)
), o AS (
  SELECT session_id, page_id AS from_page, action_time AS from_time,
         lead(page_id) OVER w AS to_page, lead(action_time) OVER w AS to_time
  FROM k WINDOW w AS (PARTITION BY session_id ORDER BY action_time, page_id)
)
SELECT session_id, from_page, to_page, from_time, to_time FROM o WHERE to_page IS NOT NULL
