-- Searches per keyword, and how many were followed by each kind of action in their session.
WITH k AS (
  SELECT session_id, action_time,
         trim(regexp_replace(lower(search_keyword),
              '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+',
              ' ', 'g')) AS keyword,
         CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
              WHEN order_category_ids IS NOT NULL THEN 'order'
              WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS kind
  FROM user_visit_action
), s AS (
  SELECT keyword, action_time,
         (SELECT max(action_time) FROM k c WHERE c.session_id = k.session_id AND c.kind = 'click') AS click,
         (SELECT max(action_time) FROM k o WHERE o.session_id = k.session_id AND o.kind = 'order') AS ordr,
         (SELECT max(action_time) FROM k p WHERE p.session_id = k.session_id AND p.kind = 'pay') AS pay
  FROM k WHERE keyword <> ''
)
SELECT keyword, count(*) AS searches,
       count(*) FILTER (WHERE click >= action_time) AS clicked,
       count(*) FILTER (WHERE ordr >= action_time) AS ordered,
       count(*) FILTER (WHERE pay >= action_time) AS paid
FROM s GROUP BY keyword
