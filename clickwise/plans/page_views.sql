-- Views of each flow page (1 to 7) among actions of users aged 20 to 50.
SELECT v.page_id, count(*) AS views
FROM user_visit_action v JOIN user_info u ON v.user_id = u.user_id
WHERE u.age BETWEEN 20 AND 50 AND v.page_id IN (1, 2, 3, 4, 5, 6, 7)
GROUP BY v.page_id
