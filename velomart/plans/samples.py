"""A small warehouse for development: some customers, with everything that belongs to them.

Customers are drawn by a hash of their id, so every run draws the same ones whatever other rows
exist. Their orders and lines follow down the foreign keys, then whatever these refer to up the
foreign keys, so no reference is broken. Every step is a join with distinct keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.plans.loading import Warehouse, table_path
from velomart.schema import LOAD_ORDER, spec

#: What is sampled because a sampled row owns it, each after its owner.
OWNED = (("orders", "customers"), ("order_items", "orders"))
#: What is sampled because a sampled row refers to it, each after all that refer to it.
REFERRED = ("staffs", "stores", "products", "brands", "categories")


def _follow(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows whose `column` is among `keys`, which has one column."""
    return rows.join(keys.toDF(column).where(F.col(column).isNotNull()).distinct(), column, "left_semi")


def consistent_sample(t, target: str, one_in: int = 10) -> DataFrame:
    """Write a sample of the typed tables `t` as nine typed tables under `target`; returns its keys.

    One in `one_in` customers is drawn, with all their orders and lines, and every store, staff
    member, product, brand and category that these refer to. Stock rows belong to it when both their
    store and product do. One row per sampled row: table_name, and key, its primary key's values.
    """
    sample = Warehouse(t.spark, target, roots={})

    def keep(name: str, rows: DataFrame) -> None:
        rows.select(*spec(name).column_names).write.parquet(table_path(target, name))

    keep("customers", t["customers"].where(F.pmod(F.xxhash64("customer_id"), F.lit(one_in)) == 0))
    done = ["customers"]
    for name, owner in OWNED:
        key = next(fk.column for fk in spec(name).foreign_keys if fk.parent == owner)
        keep(name, _follow(t[name], key, sample[owner].select(spec(owner).key[0])))
        done.append(name)
    for name in REFERRED:
        references = [sample[child].select(fk.column) for child in done for fk in spec(child).foreign_keys if fk.parent == name]
        keep(name, _follow(t[name], spec(name).key[0], reduce(DataFrame.union, references)))
        done.append(name)
    stocks = t["stocks"]
    for fk in spec("stocks").foreign_keys:
        stocks = _follow(stocks, fk.column, sample[fk.parent].select(fk.parent_column))
    keep("stocks", stocks)

    keys = [sample[s.name].select(F.lit(s.name).alias("table_name"), F.array(*[F.col(k).cast("bigint") for k in s.key]).alias("key")) for s in LOAD_ORDER]
    return reduce(DataFrame.union, keys)
