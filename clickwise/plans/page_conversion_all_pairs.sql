-- Conversion from every page to each page directly following it in a session, whole log.
WITH o AS (
  SELECT page_id AS from_page,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS to_page
  FROM user_visit_action
), t AS (
  SELECT from_page, to_page, count(*) AS transitions FROM o
  WHERE to_page IS NOT NULL GROUP BY from_page, to_page
), v AS (
  SELECT page_id, count(*) AS views FROM user_visit_action GROUP BY page_id
), j AS (
  SELECT t.from_page, t.to_page, t.transitions, v.views,
         (t.transitions * 10000) // v.views AS q, (t.transitions * 10000) % v.views AS r
  FROM t JOIN v ON t.from_page = v.page_id
), p AS (
  SELECT *, q + CASE WHEN 2 * r > views OR (2 * r = views AND q % 2 = 1) THEN 1 ELSE 0 END AS h
  FROM j
)
SELECT from_page || '->' || to_page AS page_flow, from_page, to_page, transitions, views,
       printf('%d.%02d%%', h // 100, h % 100) AS conversion_rate
FROM p
