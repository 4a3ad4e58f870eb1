"""A small shop log, made up for this test, with results worked out by hand.

The rows exercise: date and age bounds at both ends, an unknown user, an off-flow page between
two flow pages, a click that also carries an order list, a repeated id and a trailing comma in
id lists, two products sharing a name, and a rank shared by three products.
"""

import os

import pytest

from clickwise.plans import actions, categories, funnel, regions
from clickwise.plans.actions import ActionFilter
from clickwise.schemas import CITY_INFO, PRODUCT_INFO, USER_INFO, USER_VISIT_ACTION

ROWS = [
    # date, user, session, page, time, click category, click product, order ids, pay ids, city
    ("2019-07-17", 1, "s1", 1, "10:00:00", 1, 1, None, None, 1),
    ("2019-07-17", 1, "s1", 9, "10:00:05", -1, -1, None, None, 1),
    ("2019-07-17", 1, "s1", 2, "10:00:10", 1, 5, None, None, 2),
    ("2019-07-17", 1, "s1", 3, "10:00:15", -1, -1, "1,2,2", None, 1),
    ("2019-07-25", 2, "s2", 1, "11:00:00", 2, 2, "3", None, 1),
    ("2019-07-25", 2, "s2", 1, "11:00:05", -1, -1, None, "2,3,", 1),
    ("2019-07-25", 2, "s2", 2, "11:00:10", 2, 3, None, None, 2),
    ("2019-07-18", 3, "s3", 1, "12:00:00", 3, 1, None, None, 3),
    ("2019-07-26", 1, "s4", 1, "09:00:00", 3, 4, None, None, 3),
    ("2019-07-18", 9, "s5", 1, "13:00:00", 3, 1, None, None, 1),
]

CONDITION = ActionFilter("2019-07-17", "2019-07-25", 20, 50)
FLOW = [1, 2, 3, 4]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("worked-shop"))
    action_rows = [
        (d, u, s, p, f"{d} {t}", None, cc, cp, o, None, pay, None, c)
        for d, u, s, p, t, cc, cp, o, pay, c in ROWS
    ]
    tables = {
        "user_visit_action": (action_rows, USER_VISIT_ACTION),
        "user_info": ([(1, "a", "A", 20, None, None), (2, "b", "B", 50, None, None),
                       (3, "c", "C", 51, None, None)], USER_INFO),
        "city_info": ([(1, "A", "North"), (2, "B", "North"), (3, "C", "North")], CITY_INFO),
        "product_info": ([(1, "p1", None), (2, "p2", None), (3, "p3", None), (4, "p4", None),
                          (5, "p1", None)], PRODUCT_INFO),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_filter_keeps_rows_one_to_seven(spark, shop):
    kept = actions.filtered_actions(spark, shop, CONDITION).select("session_id", "page_id").collect()
    assert sorted((r.session_id, r.page_id) for r in kept) == sorted(
        [("s1", 1), ("s1", 9), ("s1", 2), ("s1", 3), ("s2", 1), ("s2", 1), ("s2", 2)]
    )


def test_top_categories(spark, shop):
    top = categories.category_top10(spark, shop, CONDITION, task_id="t").collect()
    assert [(r.task_id, r.category_id, r.click_count, r.order_count, r.pay_count) for r in top] == [
        ("t", "2", 2, 2, 1),
        ("t", "1", 2, 1, 0),
        ("t", "3", 0, 0, 1),
    ]


def test_top_sessions(spark, shop):
    rows = categories.category_session_top10(spark, shop, CONDITION, task_id="t").collect()
    assert sorted((r.category_id, r.session_id, r.action_count) for r in rows) == [
        ("1", "s1", 3),
        ("2", "s1", 1),
        ("2", "s2", 3),
        ("3", "s2", 1),
    ]


def test_page_conversion(spark, shop):
    rows = funnel.page_conversion_rate(spark, shop, CONDITION, FLOW, task_id="t").collect()
    assert sorted((r.page_flow, r.transitions, r.views, r.conversion_rate) for r in rows) == [
        ("1->2", 2, 3, "66.67%"),
        ("2->3", 1, 2, "50.00%"),
    ]


def test_area_top_products_keep_ties(spark, shop):
    rows = regions.area_product_top3(spark, shop).collect()
    assert sorted((r.area, r.product_name, r.click_count, r.remark) for r in rows) == [
        ("North", "p1", 4, "A:50.00%, B:25.00%, 其他:25.00%"),
        ("North", "p2", 1, "A:100.00%, 其他:0.00%"),
        ("North", "p3", 1, "B:100.00%, 其他:0.00%"),
        ("North", "p4", 1, "C:100.00%, 其他:0.00%"),
    ]
    ranking = regions.area_product_click_ranking(spark, shop).collect()
    assert sorted((r.product_name, r.rank) for r in ranking) == [
        ("p1", 1), ("p2", 2), ("p3", 2), ("p4", 2)
    ]
