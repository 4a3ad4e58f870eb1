-- Conversion of each adjacent pair of flow 1..7 per date, among actions of users aged 20 to 50.
WITH f AS (
  SELECT v.date, v.session_id, v.action_time, v.page_id
  FROM user_visit_action v JOIN user_info u ON v.user_id = u.user_id
  WHERE u.age BETWEEN 20 AND 50 AND v.page_id IN (1, 2, 3, 4, 5, 6, 7)
), o AS (
  SELECT date, page_id AS from_page,
         lead(page_id) OVER (PARTITION BY date, session_id ORDER BY action_time, page_id) AS to_page
  FROM f
), t AS (
  SELECT date, from_page, to_page, count(*) AS transitions FROM o
  WHERE to_page IS NOT NULL GROUP BY date, from_page, to_page
), v AS (
  SELECT date, page_id, count(*) AS views FROM f GROUP BY date, page_id
), j AS (
  SELECT t.date, t.from_page, t.to_page, t.transitions, v.views,
         (t.transitions * 10000) // v.views AS q, (t.transitions * 10000) % v.views AS r
  FROM t JOIN v ON t.date = v.date AND t.from_page = v.page_id
  WHERE (t.from_page, t.to_page) IN ((1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7))
), p AS (
  SELECT *, q + CASE WHEN 2 * r > views OR (2 * r = views AND q % 2 = 1) THEN 1 ELSE 0 END AS h
  FROM j
)
SELECT date, from_page || '->' || to_page AS page_flow, from_page, to_page, transitions, views,
       printf('%d.%02d%%', h // 100, h % 100) AS conversion_rate
FROM p
