-- Conversion of each adjacent pair of flow 1..7 per sales area, among users aged 20 to 50.
WITH f AS (
  SELECT v.session_id, v.action_time, v.page_id, v.city_id
  FROM user_visit_action v JOIN user_info u ON v.user_id = u.user_id
  WHERE u.age BETWEEN 20 AND 50 AND v.page_id IN (1, 2, 3, 4, 5, 6, 7)
), o AS (
  SELECT city_id, page_id AS from_page,
         lead(page_id) OVER (PARTITION BY session_id
                             ORDER BY action_time, page_id, city_id NULLS FIRST) AS to_page
  FROM f
), a AS (
  SELECT c.area, o.from_page, o.to_page FROM o JOIN city_info c ON o.city_id = c.city_id
), v AS (
  SELECT area, from_page, count(*) AS views FROM a GROUP BY area, from_page
), t AS (
  SELECT area, from_page, to_page, count(*) AS transitions FROM a
  WHERE to_page = from_page + 1 GROUP BY area, from_page, to_page
), j AS (
  SELECT t.*, v.views, (t.transitions * 10000) // v.views AS q, (t.transitions * 10000) % v.views AS r
  FROM t JOIN v ON t.area IS NOT DISTINCT FROM v.area AND t.from_page = v.from_page
), p AS (
  SELECT *, q + CASE WHEN 2 * r > views OR (2 * r = views AND q % 2 = 1) THEN 1 ELSE 0 END AS h
  FROM j
)
SELECT area, from_page || '->' || to_page AS page_flow, from_page, to_page, transitions, views,
       printf('%d.%02d%%', h // 100, h % 100) AS conversion_rate
FROM p
