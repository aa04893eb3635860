"""Cleaning previews, constraint reports, rejects, audit and error samples.

These jobs show the load rules at work on the raw extracts: how each parser reads its
column, which rows break which constraint, and what a refresh sets aside. All of them run
over the whole of every extract and produce long-format results (one row per row and code),
so they aggregate and filter like any other table. They take either a `Warehouse` (reading
the rows a refresh set aside) or `LoadedTables` (deriving them lazily).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.functions import cleaning as C
from velomart.operators import quality as Q
from velomart.schema import LOAD_ORDER, spec
from velomart.sources.raw import ROW


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def clean_nulls(t) -> DataFrame:
    """Customers with every missing-value token in their text turned into NULL."""
    raw = t.raw.table("customers")
    text = [c for c, ty in raw.dtypes if ty == "string"]
    return raw.select(
        ROW,
        *[C.null_if_token(c).alias(c) if c in text else F.col(c) for c in spec("customers").column_names],
    )


def clean_boolean(t) -> DataFrame:
    raw = t.raw.plain("staffs")
    return raw.select(
        "staff_id",
        C.to_boolean("active").alias("active"),
        C.boolean_ok("active").alias("active_ok"),
    )


def clean_integer(t) -> DataFrame:
    raw = t.raw.plain("staffs")
    return raw.select(
        "staff_id",
        C.to_integer("manager_id").alias("manager_id"),
        C.integer_ok("manager_id").alias("manager_ok"),
    )


def clean_dates(t) -> DataFrame:
    raw = t.raw.table("shop_orders")
    return raw.select(
        ROW,
        "order_id",
        *[C.to_date(c).alias(c) for c in ("order_date", "required_date", "shipped_date")],
    )


def clean_money(t) -> DataFrame:
    raw = t.raw.table("order_lines")
    return raw.select(
        ROW,
        "order_id",
        "item_id",
        C.to_price("list_price").alias("list_price"),
        C.to_discount("discount").alias("discount"),
        C.decimal_ok("list_price", "decimal(12,2)").alias("price_ok"),
        C.decimal_ok("discount", "decimal(5,4)").alias("discount_ok"),
    )


def _code_report(frames: list[DataFrame], with_reason: bool) -> DataFrame:
    df = _union(frames)
    cols = [
        "table_name",
        ROW,
        F.split_part("code", F.lit(":"), F.lit(2)).alias("column_name"),
    ]
    if with_reason:
        cols.append(F.split_part("code", F.lit(":"), F.lit(1)).alias("reason"))
    return df.select(*cols)


def _codes(t, prefixes: tuple[str, ...], only_with_fk: bool = False) -> list[DataFrame]:
    return [
        Q.code_rows(t.rejected(s.name), s.name, prefixes)
        for s in LOAD_ORDER
        if t.exists(s.name) and (s.foreign_keys or not only_with_fk)
    ]


def check_not_null(t) -> DataFrame:
    """One row per raw row and required column that is NULL."""
    return _code_report(_codes(t, ("null",)), with_reason=False)


def check_types_lengths(t) -> DataFrame:
    """One row per raw value that its type parser cannot read or that is too long."""
    return _code_report(_codes(t, ("type", "length")), with_reason=True)


def check_foreign_key(t) -> DataFrame:
    """One row per raw row and non-NULL reference that no accepted parent row holds."""
    return _code_report(_codes(t, ("fk",), only_with_fk=True), with_reason=False)


def check_primary_key(t) -> DataFrame:
    """One row per valid raw row that loses its key to an earlier valid row."""
    frames = [
        t.rejected(s.name)
        .where(F.array_contains("reasons", Q.DUPLICATE))
        .select(
            F.lit(s.name).alias("table_name"),
            F.col(ROW).cast("bigint").alias(ROW),
            F.col(Q.WINNER).cast("bigint").alias(Q.WINNER),
        )
        for s in LOAD_ORDER
        if t.exists(s.name)
    ]
    return _union(frames)


def split_rejects(t) -> DataFrame:
    """Rejected order lines with the raw values and every reason."""
    return t.rejected("order_items").drop(Q.WINNER)


def load_audit(t) -> DataFrame:
    """Rejected raw rows per table and reason code."""
    frames = [
        t.rejected(s.name).select(F.lit(s.name).alias("table_name"), F.explode("reasons").alias("reason"))
        for s in LOAD_ORDER
        if t.exists(s.name)
    ]
    return _union(frames).groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rows"))


def row_text(columns: list[str]) -> F.Column:
    """Raw values joined by commas in column order, NULL written as the empty string."""
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def load_error_sample(t, per_table: int = 5) -> DataFrame:
    """The first rejected rows of each table in stored order, with reasons and raw text.

    Each table's sample is a distributed top-k (`orderBy().limit()` plans as a
    take-ordered), so no table's rejects are ever gathered in one place.
    """
    frames = []
    for s in LOAD_ORDER:
        if not t.exists(s.name):
            continue
        rej = t.rejected(s.name)
        frames.append(
            rej.select(
                F.lit(s.name).alias("table_name"),
                F.col(ROW).cast("bigint").alias(ROW),
                "reasons",
                row_text(s.column_names).alias("row_text"),
            )
            .orderBy(ROW)
            .limit(per_table)
        )
    return _union(frames)
