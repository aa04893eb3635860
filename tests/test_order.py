"""Sorted jobs return their rows in the declared order.

Descending keys put NULL first, ascending keys put NULL last, and text compares as UTF-8
bytes.
"""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from velomart import jobs

DESC, ASC = "desc", "asc"

ORDERS = {
    "orders_by_city": [("order_count", DESC), ("city", ASC)],
    "avg_price_by_category": [("avg_price", DESC), ("category_name", ASC)],
    "price_range_by_brand": [("brand_name", ASC)],
    "sales_by_store": [("total_sales", DESC), ("store_name", ASC)],
    "quantity_by_category": [("total_quantity", DESC), ("category_name", ASC)],
    "avg_discount_by_product": [("avg_discount", DESC), ("product_name", ASC)],
    "staff_activity_by_store": [("active_staff", DESC), ("store_name", ASC)],
    "customer_total_spent": [("total_spent", DESC)],
    "stock_by_store_product": [("store_name", ASC), ("product_name", ASC)],
    "customers_head": [("customer_id", ASC)],
    "sort_desc": [("list_price", DESC), ("product_id", ASC)],
    "sort_asc_multi": [("state", ASC), ("city", ASC), ("store_id", ASC)],
    "limit_rows": [("product_id", ASC)],
}


def _key(value, direction):
    if isinstance(value, str):
        value = value.encode("utf-8")
    if direction == DESC:
        return (0, None) if value is None else (1, _Neg(value))
    return (1, None) if value is None else (0, value)


class _Neg:
    def __init__(self, v):
        self.v = v

    def __lt__(self, other):
        return self.v > other.v

    def __eq__(self, other):
        return self.v == other.v


@pytest.mark.parametrize("name", sorted(ORDERS))
def test_rows_come_in_declared_order(spark, name):
    rows = getattr(jobs, name)(spark, data_dir("sf0.01")).collect()
    spec = ORDERS[name]
    keys = [tuple(_key(r[c], d) for c, d in spec) for r in rows]
    assert all(not (keys[i + 1] < keys[i]) for i in range(len(keys) - 1))
    assert len(rows) > 0
