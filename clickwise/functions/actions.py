"""Column expressions over shop actions.

A shop action has no type column: it is a click, an order or a payment according to which of
its fields are set. These expressions stay inside Spark's generated code; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLICK = "click"
ORDER = "order"
PAY = "pay"

# The value that marks an unset click id.
UNSET_ID = -1


def action_kind(
    click_category: str = "click_category_id",
    order_categories: str = "order_category_ids",
    pay_categories: str = "pay_category_ids",
) -> Column:
    """'click', 'order' or 'pay', in that order of precedence; null for searches and empty rows.

    A click id that is null counts as unset, like -1. An order or payment list counts as set
    whenever it is not null, even when its text is empty.
    """
    click = F.col(click_category)
    return (
        F.when(click.isNotNull() & (click != F.lit(UNSET_ID)), F.lit(CLICK))
        .when(F.col(order_categories).isNotNull(), F.lit(ORDER))
        .when(F.col(pay_categories).isNotNull(), F.lit(PAY))
    )


def id_tokens(id_list: Column) -> Column:
    """Split comma-separated id text on every comma and drop empty tokens; no trimming."""
    return F.filter(F.split(id_list, ",", -1), lambda token: F.length(token) > 0)


def category_ids(
    kind: Column,
    click_category: str = "click_category_id",
    order_categories: str = "order_category_ids",
    pay_categories: str = "pay_category_ids",
) -> Column:
    """The category ids an action names, as text, repeats kept; null when the kind is null."""
    return (
        F.when(kind == F.lit(CLICK), F.array(F.col(click_category).cast("string")))
        .when(kind == F.lit(ORDER), id_tokens(F.col(order_categories)))
        .when(kind == F.lit(PAY), id_tokens(F.col(pay_categories)))
    )
