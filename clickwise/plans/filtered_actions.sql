-- Actions of users in user_info aged 20 to 50 (no date bound), once per matching user row.
SELECT v.date, v.user_id, v.session_id, v.page_id, v.action_time, v.search_keyword,
       v.click_category_id, v.click_product_id, v.order_category_ids, v.order_product_ids,
       v.pay_category_ids, v.pay_product_ids, v.city_id
FROM user_visit_action v
JOIN user_info u ON v.user_id = u.user_id
WHERE u.age BETWEEN 20 AND 50
