"""Exact line-value expressions shared by the sales reports.

A line's gross value is quantity times list price; its net value also applies the
fractional discount. Both stay exact decimals: quantity becomes decimal(10,0), price is
decimal(12,2) and discount decimal(5,4), so net is decimal(30,6) per line and sums fit
decimal(38,6). Any NULL factor makes the value NULL, and NULL values add nothing to sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NET_TYPE = "decimal(38,6)"
GROSS_TYPE = "decimal(38,2)"


def _qty(quantity: str | Column) -> Column:
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return q.cast("decimal(10,0)")


def gross_value(quantity="quantity", price="list_price") -> Column:
    p = F.col(price) if isinstance(price, str) else price
    return _qty(quantity) * p


def net_value(quantity="quantity", price="list_price", discount="discount") -> Column:
    d = F.col(discount) if isinstance(discount, str) else discount
    return gross_value(quantity, price) * (F.lit(1).cast("decimal(1,0)") - d)


def sum_net(col: str | Column = "net") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(NET_TYPE)


def sum_gross(col: str | Column = "gross") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(GROSS_TYPE)


def exact_mean(col: str | Column) -> Column:
    """Mean as a double from the exact decimal sum, so no digits are lost before dividing."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))
