-- Every area and product name with its click rank in the area (ties share a rank) and city shares.
WITH c AS (
  SELECT ci.area, p.product_name, ci.city_name
  FROM user_visit_action v
  JOIN city_info ci ON v.city_id = ci.city_id
  JOIN product_info p ON v.click_product_id = p.product_id
  WHERE v.click_product_id IS NOT NULL AND v.click_product_id > -1
), pc AS (
  SELECT area, product_name, city_name, count(*) AS n FROM c GROUP BY ALL
), g AS (
  SELECT area, product_name, sum(n) AS click_count FROM pc GROUP BY ALL
), l AS (
  SELECT pc.*, g.click_count,
         row_number() OVER (PARTITION BY pc.area, pc.product_name ORDER BY pc.n DESC, pc.city_name) AS pos
  FROM pc JOIN g ON pc.area IS NOT DISTINCT FROM g.area AND pc.product_name = g.product_name
  QUALIFY pos <= 2
), lq AS (
  SELECT *, (n * 10000) // click_count AS q, (n * 10000) % click_count AS r FROM l
), lp AS (
  SELECT *, q + CASE WHEN 2 * r > click_count OR (2 * r = click_count AND q % 2 = 1) THEN 1 ELSE 0 END AS h
  FROM lq
), agg AS (
  SELECT area, product_name, click_count,
         string_agg(city_name || ':' || printf('%d.%02d%%', h // 100, h % 100), ', ' ORDER BY pos) AS leaders,
         click_count - sum(n) AS rest
  FROM lp GROUP BY area, product_name, click_count
), aq AS (
  SELECT *, (rest * 10000) // click_count AS q, (rest * 10000) % click_count AS r FROM agg
), ap AS (
  SELECT *, q + CASE WHEN 2 * r > click_count OR (2 * r = click_count AND q % 2 = 1) THEN 1 ELSE 0 END AS h
  FROM aq
), ranked AS (
  SELECT area, product_name, click_count,
         leaders || ', 其他:' || printf('%d.%02d%%', h // 100, h % 100) AS remark,
         CAST(rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS INTEGER) AS rank
  FROM ap
)
SELECT area, product_name, click_count, rank, remark FROM ranked
