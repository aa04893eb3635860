"""Declared shape of the nine retail tables.

Each typed table has a spec: its columns with their kind and maximum text length, the
columns that must not be NULL, its primary key, its foreign keys and the raw extract it is
loaded from. The load rules, the data-quality checks and the expected-result SQL all read these
specs, so a table's constraints are stated once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Text read as a missing value: the empty string plus the default missing-value markers of
# the pandas CSV reader. Matching is exact and case-sensitive, without trimming.
NULL_TOKENS = (
    "",
    "NULL",
    "null",
    "None",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Column kinds. A kind says how raw text becomes the typed value and whether text can fail.
ID = "id"  # bigint key or reference, sent as a number
INT = "int"  # plain integer, sent as a number
TEXT = "text"  # free text, NULL tokens removed, optional maximum length
FLAG = "flag"  # boolean sent as text (clean_boolean rule)
INTEGER_TEXT = "integer_text"  # integer sent as text (clean_integer rule)
PRICE = "price"  # decimal(12,2) sent as text (clean_money rule)
DISCOUNT = "discount"  # decimal(5,4) sent as text (clean_money rule)
DATE_TEXT = "date_text"  # date sent as text; unreadable dates become NULL, never fail
TIMESTAMP = "timestamp"  # extract timestamp, kept as is

PRICE_TYPE = "decimal(12,2)"
DISCOUNT_TYPE = "decimal(5,4)"

SPARK_TYPE = {
    ID: "bigint",
    INT: "int",
    TEXT: "string",
    FLAG: "boolean",
    INTEGER_TEXT: "bigint",
    PRICE: PRICE_TYPE,
    DISCOUNT: DISCOUNT_TYPE,
    DATE_TEXT: "date",
    TIMESTAMP: "timestamp_ntz",
}

@dataclass(frozen=True)
class Col:
    name: str
    kind: str
    max_len: int | None = None
    required: bool = False


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str  # typed table name
    source: str  # raw extract name
    columns: tuple[Col, ...]
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        """Columns that must not be NULL: the key columns and the declared required names."""
        out = list(self.key)
        out += [c.name for c in self.columns if c.required and c.name not in out]
        return out

    def col(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def _t(name: str, n: int | None = None, required: bool = False) -> Col:
    return Col(name, TEXT, n, required)


BRANDS = TableSpec(
    "brands",
    "brands",
    (Col("brand_id", ID), _t("brand_name", 255, required=True)),
    ("brand_id",),
)

CATEGORIES = TableSpec(
    "categories",
    "categories",
    (Col("category_id", ID), _t("category_name", 255, required=True)),
    ("category_id",),
)

PRODUCTS = TableSpec(
    "products",
    "products",
    (
        Col("product_id", ID),
        _t("product_name", 255, required=True),
        Col("brand_id", ID),
        Col("category_id", ID),
        Col("model_year", INT),
        Col("list_price", PRICE),
    ),
    ("product_id",),
    (
        ForeignKey("brand_id", "brands", "brand_id"),
        ForeignKey("category_id", "categories", "category_id"),
    ),
)

CUSTOMERS = TableSpec(
    "customers",
    "customers",
    (
        Col("customer_id", ID),
        _t("first_name", 50),
        _t("last_name", 50),
        _t("phone", 25),
        _t("email", 100),
        _t("street", 100),
        _t("city", 50),
        _t("state", 25),
        _t("zip_code", 10),
    ),
    ("customer_id",),
)

STORES = TableSpec(
    "stores",
    "stores",
    (
        Col("store_id", ID),
        _t("store_name", 255),
        _t("phone", 25),
        _t("email", 100),
        _t("street", 100),
        _t("city", 50),
        _t("state", 25),
        _t("zip_code", 10),
    ),
    ("store_id",),
)

STAFFS = TableSpec(
    "staffs",
    "staffs",
    (
        Col("staff_id", ID),
        _t("first_name", 50),
        _t("last_name", 50),
        _t("email", 100),
        _t("phone", 25),
        Col("active", FLAG),
        Col("store_id", ID),
        Col("manager_id", INTEGER_TEXT),
    ),
    ("staff_id",),
    (ForeignKey("store_id", "stores", "store_id"),),
)

ORDERS = TableSpec(
    "orders",
    "shop_orders",
    (
        Col("order_id", ID),
        Col("customer_id", ID),
        Col("order_status", INT),
        Col("order_date", DATE_TEXT),
        Col("required_date", DATE_TEXT),
        Col("shipped_date", DATE_TEXT),
        Col("store_id", ID),
        Col("staff_id", ID),
        Col("extracted_at", TIMESTAMP),
    ),
    ("order_id",),
    (
        ForeignKey("customer_id", "customers", "customer_id"),
        ForeignKey("store_id", "stores", "store_id"),
        ForeignKey("staff_id", "staffs", "staff_id"),
    ),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    "order_lines",
    (
        Col("order_id", ID),
        Col("item_id", ID),
        Col("product_id", ID),
        Col("quantity", INT),
        Col("list_price", PRICE),
        Col("discount", DISCOUNT),
        Col("extracted_at", TIMESTAMP),
    ),
    ("order_id", "item_id"),
    (
        ForeignKey("order_id", "orders", "order_id"),
        ForeignKey("product_id", "products", "product_id"),
    ),
)

STOCKS = TableSpec(
    "stocks",
    "stocks",
    (Col("store_id", ID), Col("product_id", ID), Col("quantity", INT)),
    ("store_id", "product_id"),
    (
        ForeignKey("store_id", "stores", "store_id"),
        ForeignKey("product_id", "products", "product_id"),
    ),
)

# Parents come before children, so every foreign key can be checked against rows that
# have already been accepted.
LOAD_ORDER: tuple[TableSpec, ...] = (
    BRANDS,
    CATEGORIES,
    PRODUCTS,
    CUSTOMERS,
    STORES,
    STAFFS,
    ORDERS,
    ORDER_ITEMS,
    STOCKS,
)

SPECS: dict[str, TableSpec] = {s.name: s for s in LOAD_ORDER}
SPECS_BY_SOURCE: dict[str, TableSpec] = {s.source: s for s in LOAD_ORDER}


def spec(name: str) -> TableSpec:
    """Spec by typed name (`orders`) or raw extract name (`shop_orders`)."""
    if name in SPECS:
        return SPECS[name]
    return SPECS_BY_SOURCE[name]
