"""Expected-result SQL (DuckDB dialect) that states what each job returns, for testing.

The SQL runs over the raw extracts registered as views under their own names (`brands`,
`shop_orders`, `order_lines`, ...). `LOADED_TABLES_SQL` restates the load rules as common
table expressions, written independently of the Spark code: `l_<table>` holds the accepted
typed rows and `c_<table>` every raw row with its reasons. Stored position is the row's
place in its view, `row_number() OVER ()`.

Each constant below states the result of the job of the same name. Jobs whose result is an
estimate, a forecast or a side effect have no entry here; their tests check them otherwise.
"""

from __future__ import annotations

from velomart.schema import (
    DATE_TEXT,
    DISCOUNT,
    FLAG,
    INTEGER_TEXT,
    LOAD_ORDER,
    NULL_TOKENS,
    PRICE,
    SPARK_TYPE,
    TEXT,
    TableSpec,
)

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_INT = r"[+-]?[0-9]+(\.[0-9]*)?"

_DUCK_TYPE = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "decimal(12,2)": "DECIMAL(12,2)",
    "decimal(5,4)": "DECIMAL(5,4)",
}


def _tok(x: str) -> str:
    return f"(CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END)"


def _present(x: str) -> str:
    return f"trim({_tok(x)})"


def _bool(x: str) -> str:
    p = f"lower({_present(x)})"
    return (
        f"(CASE WHEN {p} IN ('t','true','y','yes') THEN true "
        f"WHEN {p} IN ('f','false','n','no') THEN false "
        f"WHEN regexp_full_match({p}, '{_DEC}') THEN try_cast({p} AS DOUBLE) <> 0 END)"
    )


def _int(x: str) -> str:
    p = _present(x)
    return (
        f"(CASE WHEN regexp_full_match({p}, '{_INT}') "
        f"THEN try_cast(regexp_extract({p}, '^([+-]?[0-9]+)', 1) AS BIGINT) END)"
    )


def _dec(x: str, ty: str) -> str:
    p = _present(x)
    return f"(CASE WHEN regexp_full_match({p}, '{_DEC}') THEN try_cast({p} AS {ty}) END)"


def _date(x: str) -> str:
    d = f"regexp_extract({_present(x)}, '^[^ T]*')"
    iso = (
        f"regexp_extract({d}, '^([0-9]{{4}})', 1) || '-' || "
        f"lpad(regexp_extract({d}, '^[0-9]{{4}}-([0-9]{{1,2}})', 1), 2, '0') || '-' || "
        f"lpad(regexp_extract({d}, '-([0-9]{{1,2}})$', 1), 2, '0')"
    )
    compact = f"substr({d}, 1, 4) || '-' || substr({d}, 5, 2) || '-' || substr({d}, 7, 2)"
    us = (
        f"regexp_extract({d}, '([0-9]{{4}})$', 1) || '-' || "
        f"lpad(regexp_extract({d}, '^([0-9]{{1,2}})/', 1), 2, '0') || '-' || "
        f"lpad(regexp_extract({d}, '/([0-9]{{1,2}})/', 1), 2, '0')"
    )
    parsed = (
        f"(CASE WHEN regexp_full_match({d}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_cast({iso} AS DATE) "
        f"WHEN regexp_full_match({d}, '[0-9]{{8}}') THEN try_cast({compact} AS DATE) "
        f"WHEN regexp_full_match({d}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_cast({us} AS DATE) END)"
    )
    return f"(CASE WHEN year({parsed}) >= 1 THEN {parsed} END)"


def _typed(s: TableSpec, name: str) -> str:
    c = s.col(name)
    x = f'"{name}"'
    if c.kind == TEXT:
        v = _tok(x)
        if c.max_len:
            v = f"(CASE WHEN length({v}) > {c.max_len} THEN substr({v}, 1, {c.max_len}) ELSE {v} END)"
    elif c.kind == FLAG:
        v = _bool(x)
    elif c.kind == INTEGER_TEXT:
        v = _int(x)
    elif c.kind == PRICE:
        v = _dec(x, "DECIMAL(12,2)")
    elif c.kind == DISCOUNT:
        v = _dec(x, "DECIMAL(5,4)")
    elif c.kind == DATE_TEXT:
        v = _date(x)
    else:
        v = x
    return f"CAST({v} AS {_DUCK_TYPE[SPARK_TYPE[c.kind]]})"


def _local_codes(s: TableSpec) -> list[str]:
    out = []
    for name in s.required:
        c = s.col(name)
        miss = f"{_tok(name)} IS NULL" if c.kind == TEXT else f"{name} IS NULL"
        out.append(f"CASE WHEN {miss} THEN 'null:{name}' END")
    for c in s.columns:
        if c.kind in (FLAG, INTEGER_TEXT, PRICE, DISCOUNT):
            out.append(
                f"CASE WHEN {_present(c.name)} IS NOT NULL AND t_{c.name} IS NULL THEN 'type:{c.name}' END"
            )
        if c.kind == TEXT and c.max_len:
            out.append(
                f"CASE WHEN length(rtrim({_tok(c.name)})) > {c.max_len} THEN 'length:{c.name}' END"
            )
    return out


def _table_ctes(s: TableSpec, p: str = "", parents: str = "l_", source: str | None = None) -> str:
    """CTEs for one table; `p` prefixes their names, `parents` names the parent tables.

    `source` takes the place of the raw extract.
    """
    cols = ", ".join(f'"{c}"' for c in s.column_names)
    typed = ", ".join(f"{_typed(s, c)} AS t_{c}" for c in s.column_names)
    local = ", ".join(_local_codes(s)) or "NULL"
    n = s.name
    joins = []
    fk_codes = []
    for i, fk in enumerate(s.foreign_keys):
        joins.append(
            f"LEFT JOIN (SELECT {fk.parent_column} AS k FROM {parents}{fk.parent}) p{i} ON p{i}.k = x.t_{fk.column}"
        )
        fk_codes.append(f"CASE WHEN x.t_{fk.column} IS NOT NULL AND p{i}.k IS NULL THEN 'fk:{fk.column}' END")
    codes = "[" + ", ".join([local] + fk_codes) + "]"
    keys = ", ".join(f"t_{k}" for k in s.key)
    on = " AND ".join(f"f.t_{k} = w.t_{k}" for k in s.key)
    acc_cols = ", ".join(f"t_{c} AS {c}" for c in s.column_names)
    return f"""
{p}x_{n} AS (
  SELECT row_number() OVER () AS row_number, {cols} FROM {source or s.source}
),
{p}t_{n} AS (
  SELECT row_number, {cols}, {typed} FROM {p}x_{n}
),
{p}f_{n} AS (
  SELECT x.*, list_filter({codes}, lambda v: v IS NOT NULL) AS codes
  FROM (SELECT * FROM {p}t_{n}) x {" ".join(joins)}
),
{p}w_{n} AS (
  SELECT {keys}, min(row_number) AS winner FROM {p}f_{n} WHERE len(codes) = 0 GROUP BY {keys}
),
{p}c_{n} AS (
  SELECT f.*, w.winner AS winner_row_number,
    list_sort(list_distinct(CASE WHEN len(f.codes) = 0 AND f.row_number <> w.winner
      THEN ['duplicate_key'] ELSE f.codes END)) AS reasons
  FROM {p}f_{n} f LEFT JOIN {p}w_{n} w ON {on} AND len(f.codes) = 0
),
{p}l_{n} AS (
  SELECT {acc_cols} FROM {p}c_{n} WHERE len(reasons) = 0
)"""


LOADED_TABLES_SQL = "WITH " + ",".join(_table_ctes(s) for s in LOAD_ORDER)


def loaded_from(prefix: str, sources: dict[str, str]) -> str:
    """The load-rule CTEs with `prefix` before their names, some raw extracts replaced by `sources`."""
    return ",".join(_table_ctes(s, prefix, f"{prefix}l_", sources.get(s.source)) for s in LOAD_ORDER)


def with_loaded(select: str) -> str:
    """A query over the load-rule CTEs."""
    return LOADED_TABLES_SQL + "\n" + select


def _net(a: str = "") -> str:
    p = f"{a}." if a else ""
    return f"CAST({p}quantity AS DECIMAL(10,0)) * {p}list_price * (CAST(1 AS DECIMAL(1,0)) - {p}discount)"


def _gross(a: str = "") -> str:
    p = f"{a}." if a else ""
    return f"CAST({p}quantity AS DECIMAL(10,0)) * {p}list_price"


JOINED_LINES = f"""
jl AS (
  SELECT i.order_id, i.item_id, i.product_id, i.quantity, i.list_price, i.discount, i.extracted_at,
         {_gross('i')} AS gross, {_net('i')} AS net,
         o.customer_id, o.order_status, o.order_date, o.store_id, o.staff_id
  FROM l_order_items i JOIN l_orders o ON i.order_id = o.order_id
)"""


def with_lines(select: str) -> str:
    return LOADED_TABLES_SQL + "," + JOINED_LINES + "\n" + select


NET38 = "DECIMAL(38,6)"
GROSS38 = "DECIMAL(38,2)"


def _union_codes(prefixes: tuple[str, ...], only_fk: bool = False, reason: bool = False) -> str:
    parts = []
    for s in LOAD_ORDER:
        if only_fk and not s.foreign_keys:
            continue
        extra = ", split_part(code, ':', 1) AS reason" if reason else ""
        cond = " OR ".join(f"starts_with(code, '{p}:')" for p in prefixes)
        parts.append(
            f"SELECT '{s.name}' AS table_name, CAST(row_number AS BIGINT) AS row_number, "
            f"split_part(code, ':', 2) AS column_name{extra} "
            f"FROM (SELECT row_number, unnest(reasons) AS code FROM c_{s.name}) WHERE {cond}"
        )
    return with_loaded(" UNION ALL ".join(parts))


CLEAN_NULLS_SQL = with_loaded(
    "SELECT CAST(row_number AS BIGINT) AS row_number, customer_id, "
    + ", ".join(
        f"{_tok(c)} AS {c}"
        for c in ("first_name", "last_name", "phone", "email", "street", "city", "state", "zip_code")
    )
    + " FROM x_customers"
)

CLEAN_BOOLEAN_SQL = (
    f"SELECT staff_id, {_bool('active')} AS active, "
    f"({_present('active')} IS NULL OR {_bool('active')} IS NOT NULL) AS active_ok FROM staffs"
)

CLEAN_INTEGER_SQL = (
    f"SELECT staff_id, {_int('manager_id')} AS manager_id, "
    f"({_present('manager_id')} IS NULL OR {_int('manager_id')} IS NOT NULL) AS manager_ok FROM staffs"
)

CLEAN_DATES_SQL = (
    "SELECT CAST(row_number() OVER () AS BIGINT) AS row_number, order_id, "
    f"{_date('order_date')} AS order_date, {_date('required_date')} AS required_date, "
    f"{_date('shipped_date')} AS shipped_date FROM shop_orders"
)

CLEAN_MONEY_SQL = (
    "SELECT CAST(row_number() OVER () AS BIGINT) AS row_number, order_id, item_id, "
    f"{_dec('list_price', 'DECIMAL(12,2)')} AS list_price, {_dec('discount', 'DECIMAL(5,4)')} AS discount, "
    f"({_present('list_price')} IS NULL OR {_dec('list_price', 'DECIMAL(12,2)')} IS NOT NULL) AS price_ok, "
    f"({_present('discount')} IS NULL OR {_dec('discount', 'DECIMAL(5,4)')} IS NOT NULL) AS discount_ok "
    "FROM order_lines"
)

CHECK_NOT_NULL_SQL = _union_codes(("null",))
CHECK_TYPES_LENGTHS_SQL = _union_codes(("type", "length"), reason=True)
CHECK_FOREIGN_KEY_SQL = _union_codes(("fk",), only_fk=True)
CHECK_PRIMARY_KEY_SQL = with_loaded(
    " UNION ALL ".join(
        f"SELECT '{s.name}' AS table_name, CAST(row_number AS BIGINT) AS row_number, "
        f"CAST(winner_row_number AS BIGINT) AS winner_row_number FROM c_{s.name} "
        "WHERE list_contains(reasons, 'duplicate_key')"
        for s in LOAD_ORDER
    )
)

SPLIT_REJECTS_SQL = with_loaded(
    "SELECT CAST(row_number AS BIGINT) AS row_number, order_id, item_id, product_id, quantity, "
    "list_price, discount, extracted_at, reasons FROM c_order_items WHERE len(reasons) > 0"
)

LOAD_AUDIT_SQL = with_loaded(
    "SELECT table_name, reason, count(*) AS rows FROM ("
    + " UNION ALL ".join(
        f"SELECT '{s.name}' AS table_name, unnest(reasons) AS reason FROM c_{s.name} WHERE len(reasons) > 0"
        for s in LOAD_ORDER
    )
    + ") GROUP BY table_name, reason"
)


def _row_text(s: TableSpec) -> str:
    return " || ',' || ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in s.column_names)


LOAD_ERROR_SAMPLE_SQL = with_loaded(
    "SELECT table_name, row_number, reasons, row_text FROM ("
    + " UNION ALL ".join(
        f"(SELECT '{s.name}' AS table_name, CAST(row_number AS BIGINT) AS row_number, reasons, "
        f"{_row_text(s)} AS row_text FROM c_{s.name} WHERE len(reasons) > 0 ORDER BY row_number LIMIT 5)"
        for s in LOAD_ORDER
    )
    + ")"
)


def _load_sql(name: str) -> str:
    return with_loaded(f"SELECT * FROM l_{name}")


WAREHOUSE_REFRESH_SQL = with_loaded(
    " UNION ALL ".join(
        f"SELECT '{s.name}' AS table_name, 'loaded' AS status, "
        f"count(*) FILTER (WHERE len(reasons) = 0) AS loaded, "
        f"count(*) FILTER (WHERE len(reasons) > 0) AS rejected FROM c_{s.name}"
        for s in LOAD_ORDER
    )
)

CUSTOMERS_HEAD_SQL = with_loaded("SELECT * FROM l_customers ORDER BY customer_id LIMIT 10")

ORDERS_BY_CITY_SQL = with_loaded(
    "SELECT c.city, count(o.order_id) AS order_count FROM l_orders o "
    "JOIN l_customers c ON o.customer_id = c.customer_id GROUP BY c.city "
    "ORDER BY order_count DESC NULLS FIRST, city"
)

AVG_PRICE_BY_CATEGORY_SQL = with_loaded(
    "SELECT cat.category_name, CAST(sum(p.list_price) AS DOUBLE) / count(p.list_price) AS avg_price "
    "FROM l_products p JOIN l_categories cat ON p.category_id = cat.category_id "
    "GROUP BY cat.category_name ORDER BY avg_price DESC NULLS FIRST, category_name"
)

PRICE_RANGE_BY_BRAND_SQL = with_loaded(
    "SELECT b.brand_name, min(p.list_price) AS min_price, max(p.list_price) AS max_price "
    "FROM l_products p JOIN l_brands b ON p.brand_id = b.brand_id GROUP BY b.brand_name ORDER BY b.brand_name"
)

SALES_BY_STORE_SQL = with_loaded(
    f"SELECT s.store_name, CAST(sum({_gross('oi')}) AS {GROSS38}) AS total_sales "
    "FROM l_order_items oi JOIN l_orders o ON oi.order_id = o.order_id "
    "JOIN l_stores s ON o.store_id = s.store_id GROUP BY s.store_name ORDER BY total_sales DESC NULLS FIRST"
)

QUANTITY_BY_CATEGORY_SQL = with_loaded(
    "SELECT cat.category_name, CAST(sum(oi.quantity) AS BIGINT) AS total_quantity "
    "FROM l_order_items oi JOIN l_products p ON oi.product_id = p.product_id "
    "JOIN l_categories cat ON p.category_id = cat.category_id GROUP BY cat.category_name "
    "ORDER BY total_quantity DESC NULLS FIRST"
)

AVG_DISCOUNT_BY_PRODUCT_SQL = with_loaded(
    "SELECT p.product_name, CAST(sum(oi.discount) AS DOUBLE) / count(oi.discount) AS avg_discount "
    "FROM l_order_items oi JOIN l_products p ON oi.product_id = p.product_id "
    "GROUP BY p.product_name ORDER BY avg_discount DESC NULLS FIRST"
)

STAFF_ACTIVITY_BY_STORE_SQL = with_loaded(
    "SELECT s.store_name, CAST(sum(CASE WHEN st.active THEN 1 ELSE 0 END) AS BIGINT) AS active_staff, "
    "CAST(sum(CASE WHEN NOT st.active THEN 1 ELSE 0 END) AS BIGINT) AS inactive_staff "
    "FROM l_staffs st JOIN l_stores s ON st.store_id = s.store_id GROUP BY s.store_name "
    "ORDER BY active_staff DESC"
)

CUSTOMER_TOTAL_SPENT_SQL = with_loaded(
    f"SELECT c.first_name || ' ' || c.last_name AS customer_name, CAST(sum({_net('oi')}) AS {NET38}) AS total_spent "
    "FROM l_orders o JOIN l_customers c ON o.customer_id = c.customer_id "
    "JOIN l_order_items oi ON o.order_id = oi.order_id "
    "GROUP BY c.customer_id, c.first_name, c.last_name ORDER BY total_spent DESC NULLS FIRST"
)

STOCK_BY_STORE_PRODUCT_SQL = with_loaded(
    "SELECT s.store_name, p.product_name, st.quantity FROM l_stocks st "
    "JOIN l_stores s ON st.store_id = s.store_id JOIN l_products p ON st.product_id = p.product_id "
    "ORDER BY s.store_name, p.product_name"
)

NET_SALES_BY_STORE_SQL = with_lines(
    f"SELECT store_id, CAST(sum(gross) AS {GROSS38}) AS gross_sales, CAST(sum(net) AS {NET38}) AS net_sales, "
    "count(*) AS line_count FROM jl WHERE store_id IS NOT NULL GROUP BY store_id"
)

MONTHLY_SALES_BY_STORE_SQL = with_lines(
    f"SELECT store_id, CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(net) AS {NET38}) AS net_sales, "
    "count(DISTINCT order_id) AS order_count FROM jl WHERE store_id IS NOT NULL AND order_date IS NOT NULL "
    "GROUP BY store_id, month"
)

SALES_BY_BRAND_SQL = with_lines(
    f"SELECT b.brand_id, b.brand_name, CAST(sum(jl.quantity) AS BIGINT) AS units, CAST(sum(jl.net) AS {NET38}) AS net_sales "
    "FROM jl JOIN l_products p ON jl.product_id = p.product_id JOIN l_brands b ON p.brand_id = b.brand_id "
    "GROUP BY b.brand_id, b.brand_name"
)

SALES_ROLLUP_STATE_CITY_STORE_SQL = with_lines(
    "SELECT CAST(grouping(s.state) + grouping(s.city) + grouping(s.store_id) AS INTEGER) AS level, "
    f"s.state, s.city, s.store_id, CAST(sum(jl.net) AS {NET38}) AS net_sales "
    "FROM jl JOIN l_stores s ON jl.store_id = s.store_id GROUP BY ROLLUP (s.state, s.city, s.store_id)"
)

SALES_CUBE_BRAND_CATEGORY_SQL = with_lines(
    "SELECT CAST(grouping(p.category_id) + 2 * grouping(p.brand_id) AS INTEGER) AS level, "
    "p.brand_id, p.category_id, CAST(sum(jl.quantity) AS BIGINT) AS units "
    "FROM jl JOIN l_products p ON jl.product_id = p.product_id GROUP BY CUBE (p.brand_id, p.category_id)"
)

ORDER_TOTALS_SQL = with_lines(
    f"SELECT order_id, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS units, "
    f"CAST(sum(gross) AS {GROSS38}) AS gross, CAST(sum(net) AS {NET38}) AS net FROM jl GROUP BY order_id"
)

AVERAGE_ORDER_VALUE_BY_STORE_SQL = with_lines(
    "SELECT store_id, count(*) AS orders, CAST(sum(order_net) AS DOUBLE) / count(*) AS avg_order_value FROM ("
    "SELECT order_id, store_id, sum(net) AS order_net FROM jl WHERE store_id IS NOT NULL "
    "GROUP BY order_id, store_id) WHERE order_net IS NOT NULL GROUP BY store_id"
)

TOP_PRODUCTS_PER_CATEGORY_SQL = with_lines(
    f"SELECT category_id, CAST(rank AS INTEGER) AS rank, product_id, CAST(net_sales AS {NET38}) AS net_sales FROM ("
    "SELECT p.category_id, jl.product_id, sum(jl.net) AS net_sales, row_number() OVER "
    "(PARTITION BY p.category_id ORDER BY sum(jl.net) DESC, jl.product_id) AS rank "
    "FROM jl JOIN l_products p ON jl.product_id = p.product_id WHERE p.category_id IS NOT NULL "
    "GROUP BY p.category_id, jl.product_id HAVING sum(jl.net) IS NOT NULL) WHERE rank <= 5"
)

TOP_CUSTOMERS_PER_STORE_SQL = with_lines(
    f"SELECT store_id, CAST(rank AS INTEGER) AS rank, customer_id, CAST(net_spent AS {NET38}) AS net_spent FROM ("
    "SELECT store_id, customer_id, sum(net) AS net_spent, row_number() OVER "
    "(PARTITION BY store_id ORDER BY sum(net) DESC, customer_id) AS rank FROM jl "
    "WHERE store_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY store_id, customer_id "
    "HAVING sum(net) IS NOT NULL) WHERE rank <= 3"
)

STAFF_SALES_RANKING_SQL = with_lines(
    f"SELECT store_id, staff_id, CAST(sum(net) AS {NET38}) AS net_sales, CAST(row_number() OVER "
    "(PARTITION BY store_id ORDER BY sum(net) DESC, staff_id) AS INTEGER) AS rank FROM jl "
    "WHERE store_id IS NOT NULL AND staff_id IS NOT NULL GROUP BY store_id, staff_id HAVING sum(net) IS NOT NULL"
)

RUNNING_DAILY_SALES_BY_STORE_SQL = with_lines(
    f"SELECT store_id, day, daily_net, CAST(sum(daily_net) OVER (PARTITION BY store_id ORDER BY day "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {NET38}) AS cumulative_net FROM ("
    f"SELECT store_id, order_date AS day, CAST(coalesce(sum(net), 0) AS {NET38}) AS daily_net FROM jl "
    "WHERE store_id IS NOT NULL AND order_date IS NOT NULL GROUP BY store_id, order_date)"
)

MOVING_AVERAGE_DAILY_SALES_SQL = with_lines(
    f"SELECT day, net_sales, avg(CAST(net_sales AS DOUBLE)) OVER (ORDER BY day "
    "RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS avg_7d FROM ("
    f"SELECT CAST(d.day AS DATE) AS day, CAST(coalesce(x.net, 0) AS {NET38}) AS net_sales FROM "
    "(SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS day FROM jl "
    "WHERE order_date IS NOT NULL) d LEFT JOIN (SELECT order_date, sum(net) AS net FROM jl "
    "WHERE order_date IS NOT NULL GROUP BY order_date) x ON CAST(d.day AS DATE) = x.order_date)"
)

CATALOG_PRICE_DEVIATION_SQL = with_loaded(
    "SELECT oi.product_id, count(*) AS lines, count(*) FILTER (WHERE oi.list_price <> p.list_price) AS off_price_lines, "
    "CAST(count(*) FILTER (WHERE oi.list_price <> p.list_price) AS DOUBLE) / count(*) AS off_share, "
    "min(oi.list_price) AS min_line_price, max(oi.list_price) AS max_line_price "
    "FROM l_order_items oi JOIN l_products p ON oi.product_id = p.product_id "
    "WHERE oi.list_price IS NOT NULL AND p.list_price IS NOT NULL GROUP BY oi.product_id"
)

CUSTOMER_RFM_SQL = with_lines(
    "SELECT o.customer_id, o.orders, o.last_order_date, "
    "CAST(DATE '2024-01-01' - o.last_order_date AS INTEGER) AS recency_days, "
    f"CAST(coalesce(s.monetary, 0) AS {NET38}) AS monetary FROM "
    "(SELECT customer_id, count(*) AS orders, max(order_date) AS last_order_date FROM l_orders "
    "WHERE customer_id IS NOT NULL GROUP BY customer_id) o LEFT JOIN "
    "(SELECT customer_id, sum(net) AS monetary FROM jl WHERE customer_id IS NOT NULL GROUP BY customer_id) s "
    "ON o.customer_id = s.customer_id"
)

CUSTOMER_COHORT_RETENTION_SQL = with_loaded(
    "SELECT cohort_month, CAST(months_since AS INTEGER) AS months_since, count(DISTINCT customer_id) AS active_customers, "
    "cohort_size, CAST(count(DISTINCT customer_id) AS DOUBLE) / cohort_size AS retention FROM ("
    "SELECT o.customer_id, c.cohort_month, c.cohort_size, "
    "(year(o.order_date) - year(c.cohort_month)) * 12 + month(o.order_date) - month(c.cohort_month) AS months_since "
    "FROM l_orders o JOIN (SELECT customer_id, cohort_month, count(*) OVER (PARTITION BY cohort_month) AS cohort_size "
    "FROM (SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month FROM l_orders "
    "WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id)) c "
    "ON o.customer_id = c.customer_id WHERE o.order_date IS NOT NULL) "
    "GROUP BY cohort_month, months_since, cohort_size"
)

REPEAT_CUSTOMER_RATE_BY_STORE_SQL = with_loaded(
    "SELECT store_id, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers, "
    "CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_rate FROM ("
    "SELECT store_id, customer_id, count(*) AS n FROM l_orders WHERE store_id IS NOT NULL "
    "AND customer_id IS NOT NULL GROUP BY store_id, customer_id) GROUP BY store_id"
)

CUSTOMERS_WITHOUT_ORDERS_SQL = with_loaded(
    "SELECT customer_id, first_name, last_name, email FROM l_customers c WHERE NOT EXISTS "
    "(SELECT 1 FROM l_orders o WHERE o.customer_id = c.customer_id)"
)

_EMAIL_NORM = "lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g'))"

DUPLICATE_CUSTOMER_EMAILS_SQL = with_loaded(
    f"SELECT {_EMAIL_NORM} AS email_norm, list_sort(list(customer_id)) AS customer_ids, count(*) AS customers "
    "FROM l_customers WHERE email IS NOT NULL GROUP BY email_norm HAVING count(*) >= 2"
)

CUSTOMER_DEDUP_SURVIVORS_SQL = with_loaded(
    f"SELECT customer_id, CASE WHEN email IS NULL THEN customer_id ELSE min(customer_id) OVER "
    f"(PARTITION BY {_EMAIL_NORM}) END AS survivor_id FROM l_customers"
)

LATE_SHIPMENTS_BY_STORE_SQL = with_loaded(
    "SELECT store_id, count(*) AS shipped_orders, count(*) FILTER (WHERE shipped_date > required_date) AS late_orders, "
    "CAST(count(*) FILTER (WHERE shipped_date > required_date) AS DOUBLE) / count(*) AS late_rate FROM l_orders "
    "WHERE store_id IS NOT NULL AND shipped_date IS NOT NULL AND required_date IS NOT NULL GROUP BY store_id"
)

SHIPPING_LEAD_TIME_BY_STORE_SQL = with_loaded(
    "SELECT store_id, count(*) AS shipped_orders, avg(shipped_date - order_date) AS avg_days, "
    "CAST(max(shipped_date - order_date) AS INTEGER) AS max_days FROM l_orders WHERE store_id IS NOT NULL "
    "AND order_date IS NOT NULL AND shipped_date IS NOT NULL GROUP BY store_id"
)

ORDER_STATUS_SUMMARY_SQL = with_loaded(
    "SELECT order_status, count(*) AS orders, count(shipped_date) AS shipped FROM l_orders GROUP BY order_status"
)

LATE_ORDER_ARRIVALS_SQL = with_loaded(
    "SELECT store_id, count(*) AS orders, count(*) FILTER (WHERE CAST(extracted_at AS DATE) - order_date > 7) AS late_orders, "
    "CAST(max(CAST(extracted_at AS DATE) - order_date) AS INTEGER) AS max_delay_days FROM l_orders "
    "WHERE store_id IS NOT NULL AND order_date IS NOT NULL GROUP BY store_id"
)

STOCK_VALUE_BY_STORE_SQL = with_loaded(
    "SELECT st.store_id, count(*) AS stock_rows, CAST(sum(st.quantity) AS BIGINT) AS units, "
    f"CAST(sum(CAST(st.quantity AS DECIMAL(10,0)) * p.list_price) AS {GROSS38}) AS stock_value "
    "FROM l_stocks st JOIN l_products p ON st.product_id = p.product_id GROUP BY st.store_id"
)

PRODUCTS_WITHOUT_STOCK_SQL = with_loaded(
    "SELECT p.product_id, p.product_name, (SELECT count(*) FROM l_stocks s WHERE s.product_id = p.product_id) AS stock_rows "
    "FROM l_products p WHERE NOT EXISTS (SELECT 1 FROM l_stocks s WHERE s.product_id = p.product_id AND s.quantity > 0)"
)

PRODUCTS_NEVER_ORDERED_SQL = with_loaded(
    "SELECT product_id, product_name, category_id FROM l_products p WHERE NOT EXISTS "
    "(SELECT 1 FROM l_order_items i WHERE i.product_id = p.product_id)"
)


def _recent(days: int) -> str:
    return (
        "SELECT store_id, product_id, CAST(sum(quantity) AS BIGINT) AS units FROM jl "
        "WHERE store_id IS NOT NULL AND order_date IS NOT NULL "
        f"AND order_date > (SELECT max(order_date) FROM jl) - {days} "
        "AND order_date <= (SELECT max(order_date) FROM jl) GROUP BY store_id, product_id"
    )


OUT_OF_STOCK_IN_DEMAND_SQL = with_lines(
    "SELECT d.store_id, d.product_id, d.units AS units_30d, s.quantity AS stock_quantity FROM "
    f"({_recent(30)}) d LEFT JOIN l_stocks s ON d.store_id = s.store_id AND d.product_id = s.product_id "
    "WHERE d.units > 0 AND (s.quantity IS NULL OR s.quantity <= 0)"
)

STOCK_COVER_DAYS_SQL = with_lines(
    "SELECT s.store_id, s.product_id, s.quantity, CAST(coalesce(d.units, 0) AS BIGINT) AS units_90d, "
    "CASE WHEN coalesce(d.units, 0) > 0 THEN s.quantity * 90.0 / d.units END AS cover_days "
    f"FROM l_stocks s LEFT JOIN ({_recent(90)}) d ON d.store_id = s.store_id AND d.product_id = s.product_id "
    "WHERE s.quantity > 0"
)

BASKET_PRODUCT_PAIRS_SQL = with_lines(
    ", b AS (SELECT DISTINCT order_id, product_id FROM jl WHERE product_id IS NOT NULL), "
    "t AS (SELECT greatest(2, CAST(ceil(0.001 * count(DISTINCT order_id)) AS BIGINT)) AS th FROM b) "
    "SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders FROM b x JOIN b y "
    "ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY x.product_id, y.product_id "
    "HAVING count(*) >= (SELECT th FROM t)"
)

_ORDER_COLS = "order_id, customer_id, order_status, order_date, required_date, shipped_date, store_id, staff_id, extracted_at"
_LINE_COLS = "order_id, item_id, product_id, quantity, list_price, discount, extracted_at"


def _typed_cols(cols: str) -> str:
    return ", ".join(f"t_{c.strip()} AS {c.strip()}" for c in cols.split(","))


ORDERS_UPSERT_LATEST_SQL = with_loaded(
    f"SELECT {_ORDER_COLS} FROM (SELECT {_typed_cols(_ORDER_COLS)}, row_number() OVER (PARTITION BY t_order_id "
    "ORDER BY t_extracted_at DESC, row_number DESC) AS k FROM c_orders "
    "WHERE len(reasons) = 0 OR reasons = ['duplicate_key']) WHERE k = 1"
)

SALES_AS_OF_SQL = with_loaded(
    """, months AS (
  SELECT DISTINCT CAST(date_trunc('month', extracted_at) + INTERVAL 1 MONTH AS DATE) AS as_of
  FROM (SELECT extracted_at FROM shop_orders UNION ALL SELECT extracted_at FROM order_lines) WHERE extracted_at IS NOT NULL
), o AS (
  SELECT as_of, t_order_id, t_store_id, t_order_status, row_number() OVER (
    PARTITION BY as_of, t_order_id ORDER BY t_extracted_at DESC, row_number DESC) AS k
  FROM c_orders JOIN months ON t_extracted_at < as_of WHERE len(reasons) = 0 OR reasons = ['duplicate_key']
), i AS (
  SELECT as_of, t_order_id, t_quantity AS quantity, t_list_price AS list_price, t_discount AS discount, row_number() OVER (
    PARTITION BY as_of, t_order_id, t_item_id ORDER BY t_extracted_at DESC, row_number DESC) AS k
  FROM c_order_items JOIN months ON t_extracted_at < as_of WHERE len(reasons) = 0 OR reasons = ['duplicate_key']
)
SELECT o.as_of, t_store_id AS store_id, t_order_status AS order_status, count(*) AS lines, """
    + f"CAST(coalesce(sum({_net('i')}), 0) AS {NET38}) AS net_sales "
    "FROM i JOIN o ON i.as_of = o.as_of AND i.t_order_id = o.t_order_id WHERE i.k = 1 AND o.k = 1 GROUP BY ALL"
)

TIME_TO_NEXT_ORDER_SQL = with_loaded(
    """, days AS (
  SELECT DISTINCT customer_id, order_date FROM l_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), waits AS (
  SELECT order_date, (SELECT min(n.order_date) FROM days n WHERE n.customer_id = d.customer_id AND n.order_date > d.order_date) AS next FROM days d
), lengths AS (
  SELECT coalesce(next, (SELECT max(order_date) FROM days)) - order_date AS days, next IS NOT NULL AS ended FROM waits
), risks AS (
  SELECT r.days, (SELECT count(*) FROM lengths l WHERE l.days >= r.days) AS at_risk, r.returned
  FROM (SELECT days, count(*) AS returned FROM lengths WHERE ended GROUP BY days) r
)
SELECT CAST(days AS INTEGER) AS days, at_risk, returned,
  (SELECT product(1 - s.returned / s.at_risk) FROM risks s WHERE s.days <= r.days) AS still_waiting FROM risks r"""
)

UNUSUAL_SALES_DAYS_SQL = with_loaded(
    """, known AS (
  SELECT store_id, order_date FROM l_orders WHERE store_id IS NOT NULL AND order_date IS NOT NULL
), every AS (
  SELECT store_id, CAST(unnest(generate_series(CAST(min(order_date) AS TIMESTAMP), CAST((SELECT max(order_date) FROM known) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM known GROUP BY store_id
), days AS (
  SELECT e.store_id, e.day, count(k.store_id) AS orders FROM every e
  LEFT JOIN known k ON k.store_id = e.store_id AND k.order_date = e.day GROUP BY ALL
), near AS (
  SELECT d.store_id, d.day, d.orders, n.orders AS other FROM days d
  JOIN days n ON n.store_id = d.store_id AND abs(n.day - d.day) <= 42 AND (n.day - d.day) % 7 = 0
), usual AS (
  SELECT *, median(other) OVER (PARTITION BY store_id, day) AS usual_orders FROM near
), spreads AS (
  SELECT store_id, day, orders, usual_orders, median(abs(other - usual_orders)) AS spread FROM usual GROUP BY ALL
)
SELECT store_id, day, orders, usual_orders, abs(orders - usual_orders) / spread AS distance
FROM spreads WHERE spread > 0 AND abs(orders - usual_orders) > 5 * spread"""
)

ORDER_LINES_UPSERT_LATEST_SQL = with_loaded(
    f"SELECT {_LINE_COLS} FROM (SELECT {_typed_cols(_LINE_COLS)}, row_number() OVER (PARTITION BY t_order_id, t_item_id "
    "ORDER BY t_extracted_at DESC, row_number DESC) AS k FROM c_order_items "
    "WHERE len(reasons) = 0 OR reasons = ['duplicate_key']) WHERE k = 1"
)

ORDERS_INCREMENTAL_APPEND_SQL = with_loaded(
    f"SELECT {_ORDER_COLS} FROM (SELECT {_typed_cols(_ORDER_COLS)}, row_number() OVER (PARTITION BY t_order_id "
    "ORDER BY CASE WHEN t_extracted_at < TIMESTAMP '2023-01-01' THEN DATE '1900-01-01' "
    "ELSE CAST(t_extracted_at AS DATE) END, row_number) AS k FROM c_orders "
    "WHERE len(reasons) = 0 OR reasons = ['duplicate_key']) WHERE k = 1"
)

REPORT_EXPORT_CSV_SQL = STOCK_BY_STORE_PRODUCT_SQL

SQL_ADHOC_SQL = with_loaded(
    "SELECT s.store_name, o.order_status, count(DISTINCT o.order_id) AS orders, "
    f"CAST(sum({_net('i')}) AS {NET38}) AS net_sales FROM l_orders o "
    "JOIN l_stores s ON o.store_id = s.store_id JOIN l_order_items i ON i.order_id = o.order_id "
    "GROUP BY s.store_name, o.order_status"
)

# Manager chains by recursion: each step follows one manager link to a loaded member,
# stopping before the member itself or a member already on the path.

STAFF_MANAGEMENT_CHAIN_SQL = (
    LOADED_TABLES_SQL.replace("WITH ", "WITH RECURSIVE ", 1)
    + """,
walk(staff_id, cur, depth, path) AS (
  SELECT staff_id, staff_id, 0, [staff_id] FROM l_staffs
  UNION ALL
  SELECT w.staff_id, m.staff_id, w.depth + 1, list_append(w.path, m.staff_id)
  FROM walk w JOIN l_staffs c ON c.staff_id = w.cur JOIN l_staffs m ON m.staff_id = c.manager_id
  WHERE NOT list_contains(w.path, m.staff_id)
),
last AS (
  SELECT staff_id, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY staff_id
)
SELECT l.staff_id,
  CASE WHEN c.manager_id IS NULL THEN 'top'
       WHEN NOT EXISTS (SELECT 1 FROM l_staffs x WHERE x.staff_id = c.manager_id) THEN 'unknown'
       ELSE 'loop' END AS status,
  CASE WHEN c.manager_id IS NULL OR NOT EXISTS (SELECT 1 FROM l_staffs x WHERE x.staff_id = c.manager_id)
       THEN l.cur END AS top_id,
  CAST(CASE WHEN c.manager_id IS NULL OR NOT EXISTS (SELECT 1 FROM l_staffs x WHERE x.staff_id = c.manager_id)
       THEN l.depth END AS INTEGER) AS depth
FROM last l JOIN l_staffs c ON c.staff_id = l.cur"""
)

TEAM_SALES_ROLLUP_SQL = (
    LOADED_TABLES_SQL.replace("WITH ", "WITH RECURSIVE ", 1)
    + ","
    + JOINED_LINES
    + """,
walk(staff_id, cur, path) AS (
  SELECT staff_id, staff_id, [staff_id] FROM l_staffs
  UNION ALL
  SELECT w.staff_id, m.staff_id, list_append(w.path, m.staff_id)
  FROM walk w JOIN l_staffs c ON c.staff_id = w.cur JOIN l_staffs m ON m.staff_id = c.manager_id
  WHERE NOT list_contains(w.path, m.staff_id)
),
sales AS (SELECT staff_id, sum(net) AS net FROM jl WHERE staff_id IS NOT NULL GROUP BY staff_id)
SELECT w.cur AS staff_id, count(*) AS team_size, CAST(coalesce(sum(s.net), 0) AS DECIMAL(38,6)) AS team_net_sales
FROM walk w LEFT JOIN sales s ON s.staff_id = w.staff_id GROUP BY w.cur"""
)


def _abort_ctes(s: TableSpec) -> str:
    """Abort mode: a table with any rejected row is written empty (`a_out_<table>`)."""
    return _table_ctes(s, "a_", "a_out_") + f""",
a_out_{s.name} AS (
  SELECT * FROM a_l_{s.name} WHERE NOT EXISTS (SELECT 1 FROM a_c_{s.name} WHERE len(reasons) > 0)
)"""


WAREHOUSE_REFRESH_ABORT_SQL = (
    "WITH "
    + ",".join(_abort_ctes(s) for s in LOAD_ORDER)
    + "\n"
    + " UNION ALL ".join(
        f"SELECT '{s.name}' AS table_name, "
        f"CASE WHEN count(*) FILTER (WHERE len(reasons) > 0) > 0 THEN 'aborted' ELSE 'loaded' END AS status, "
        f"CASE WHEN count(*) FILTER (WHERE len(reasons) > 0) > 0 THEN 0 ELSE count(*) END AS loaded, "
        f"count(*) FILTER (WHERE len(reasons) > 0) AS rejected FROM a_c_{s.name}"
        for s in LOAD_ORDER
    )
)

_REPORT_ORDER = (
    ("customers_head", CUSTOMERS_HEAD_SQL),
    ("orders_by_city", ORDERS_BY_CITY_SQL),
    ("avg_price_by_category", AVG_PRICE_BY_CATEGORY_SQL),
    ("price_range_by_brand", PRICE_RANGE_BY_BRAND_SQL),
    ("sales_by_store", SALES_BY_STORE_SQL),
    ("quantity_by_category", QUANTITY_BY_CATEGORY_SQL),
    ("avg_discount_by_product", AVG_DISCOUNT_BY_PRODUCT_SQL),
    ("staff_activity_by_store", STAFF_ACTIVITY_BY_STORE_SQL),
    ("customer_total_spent", CUSTOMER_TOTAL_SPENT_SQL),
    ("stock_by_store_product", STOCK_BY_STORE_PRODUCT_SQL),
)

REPORT_BATCH_SQL = " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS number, '{name}' AS name, 'ok' AS status, "
    f"(SELECT count(*) FROM ({sql})) AS row_count"
    for i, (name, sql) in enumerate(_REPORT_ORDER, start=1)
)

ORDER_LINE_CORRECTIONS_SQL = (
    "WITH r AS (SELECT row_number() OVER () AS rn, * FROM order_lines) "
    "SELECT order_id, item_id, count(*) AS versions, arg_min(quantity, rn) AS first_quantity, "
    "arg_max(quantity, (extracted_at, rn)) AS latest_quantity, arg_min(extracted_at, rn) AS first_extracted_at, "
    "max(extracted_at) AS latest_extracted_at FROM r WHERE order_id IS NOT NULL AND item_id IS NOT NULL "
    "GROUP BY order_id, item_id HAVING count(DISTINCT coalesce(CAST(quantity AS VARCHAR), 'null')) > 1"
)

PRICE_CHANGES_BY_PRODUCT_SQL = (
    f"WITH r AS (SELECT row_number() OVER () AS rn, product_id, {_dec('list_price', 'DECIMAL(12,2)')} AS price "
    "FROM products) SELECT product_id, count(*) AS rows, arg_min(price, rn) AS first_price, "
    "arg_max(price, rn) AS last_price FROM r WHERE product_id IS NOT NULL GROUP BY product_id "
    "HAVING count(DISTINCT coalesce(CAST(price AS VARCHAR), 'null')) > 1"
)


# The relational building blocks, one construct each.
RELATIONAL_SQL = {
    "table_scan": with_loaded("SELECT * FROM l_customers"),
    "project_alias": with_loaded("SELECT order_id, customer_id AS buyer_id, store_id AS shop_id FROM l_orders"),
    "join_inner": with_loaded("SELECT p.product_id, p.product_name, c.category_name FROM l_products p JOIN l_categories c ON p.category_id = c.category_id"),
    "join_chain": with_loaded("SELECT i.order_id, i.item_id, s.store_name FROM l_order_items i JOIN l_orders o ON i.order_id = o.order_id JOIN l_stores s ON o.store_id = s.store_id"),
    "join_star": with_loaded("SELECT o.order_id, c.city, s.store_name FROM l_orders o JOIN l_customers c ON o.customer_id = c.customer_id JOIN l_stores s ON o.store_id = s.store_id"),
    "group_by_key": with_loaded("SELECT store_id, count(*) AS orders FROM l_orders GROUP BY store_id"),
    "group_by_multi_key": with_loaded("SELECT c.first_name, c.last_name, count(o.order_id) AS orders FROM l_orders o JOIN l_customers c ON o.customer_id = c.customer_id GROUP BY c.customer_id, c.first_name, c.last_name"),
    "agg_count": with_loaded("SELECT count(*) AS customers, count(phone) AS with_phone, count(email) AS with_email FROM l_customers"),
    "agg_sum": with_loaded("SELECT order_id, CAST(sum(quantity) AS BIGINT) AS units FROM l_order_items GROUP BY order_id"),
    "agg_avg": with_loaded("SELECT brand_id, CAST(sum(list_price) AS DOUBLE) / count(list_price) AS avg_price FROM l_products GROUP BY brand_id"),
    "agg_min_max": with_loaded("SELECT store_id, min(order_date) AS first_order, max(order_date) AS last_order FROM l_orders GROUP BY store_id"),
    "agg_conditional": with_loaded("SELECT store_id, CAST(sum(CASE WHEN active THEN 1 ELSE 0 END) AS BIGINT) AS active_staff, CAST(sum(CASE WHEN NOT active THEN 1 ELSE 0 END) AS BIGINT) AS inactive_staff FROM l_staffs GROUP BY store_id"),
    "decimal_arithmetic": with_loaded("SELECT order_id, item_id, CAST(quantity AS DECIMAL(10,0)) * list_price * (1 - discount) AS net FROM l_order_items"),
    "string_concat": with_loaded("SELECT customer_id, first_name || ' ' || last_name AS customer_name FROM l_customers"),
    "sort_desc": with_loaded("SELECT product_id, list_price FROM l_products ORDER BY list_price DESC NULLS FIRST, product_id"),
    "sort_asc_multi": with_loaded("SELECT store_id, state, city FROM l_stores ORDER BY state NULLS LAST, city NULLS LAST, store_id"),
    "limit_rows": with_loaded("SELECT * FROM l_products ORDER BY product_id LIMIT 10"),
}

STALE_STOCK_BY_STORE_SQL = with_lines(
    "SELECT s.store_id, s.product_id, p.product_name, s.quantity, "
    "CAST(CAST(s.quantity AS DECIMAL(10,0)) * p.list_price AS DECIMAL(38,2)) AS stock_value "
    "FROM l_stocks s JOIN l_products p ON s.product_id = p.product_id WHERE s.quantity > 0 "
    "AND NOT EXISTS (SELECT 1 FROM jl WHERE jl.product_id = s.product_id AND jl.quantity > 0 "
    "AND jl.order_date > (SELECT max(order_date) FROM jl) - 180 AND jl.order_date <= (SELECT max(order_date) FROM jl))"
)

STAFF_INACTIVITY_BY_STORE_SQL = with_loaded(
    "SELECT store_id, count(*) AS staff, count(active) AS known, count(*) FILTER (WHERE NOT active) AS inactive, "
    "CASE WHEN count(active) > 0 THEN CAST(count(*) FILTER (WHERE NOT active) AS DOUBLE) / count(active) END "
    "AS inactive_share FROM l_staffs WHERE store_id IS NOT NULL GROUP BY store_id"
)


def oracle_sql() -> dict[str, str]:
    """Expected-result SQL per job name."""
    out = {
        "clean_nulls": CLEAN_NULLS_SQL,
        "clean_boolean": CLEAN_BOOLEAN_SQL,
        "clean_integer": CLEAN_INTEGER_SQL,
        "clean_dates": CLEAN_DATES_SQL,
        "clean_money": CLEAN_MONEY_SQL,
        "check_not_null": CHECK_NOT_NULL_SQL,
        "check_types_lengths": CHECK_TYPES_LENGTHS_SQL,
        "check_primary_key": CHECK_PRIMARY_KEY_SQL,
        "check_foreign_key": CHECK_FOREIGN_KEY_SQL,
        "split_rejects": SPLIT_REJECTS_SQL,
        "load_audit": LOAD_AUDIT_SQL,
        "load_error_sample": LOAD_ERROR_SAMPLE_SQL,
        "warehouse_refresh": WAREHOUSE_REFRESH_SQL,
        "customers_head": CUSTOMERS_HEAD_SQL,
        "orders_by_city": ORDERS_BY_CITY_SQL,
        "avg_price_by_category": AVG_PRICE_BY_CATEGORY_SQL,
        "price_range_by_brand": PRICE_RANGE_BY_BRAND_SQL,
        "sales_by_store": SALES_BY_STORE_SQL,
        "quantity_by_category": QUANTITY_BY_CATEGORY_SQL,
        "avg_discount_by_product": AVG_DISCOUNT_BY_PRODUCT_SQL,
        "staff_activity_by_store": STAFF_ACTIVITY_BY_STORE_SQL,
        "customer_total_spent": CUSTOMER_TOTAL_SPENT_SQL,
        "stock_by_store_product": STOCK_BY_STORE_PRODUCT_SQL,
        "net_sales_by_store": NET_SALES_BY_STORE_SQL,
        "monthly_sales_by_store": MONTHLY_SALES_BY_STORE_SQL,
        "sales_by_brand": SALES_BY_BRAND_SQL,
        "sales_rollup_state_city_store": SALES_ROLLUP_STATE_CITY_STORE_SQL,
        "sales_cube_brand_category": SALES_CUBE_BRAND_CATEGORY_SQL,
        "order_totals": ORDER_TOTALS_SQL,
        "average_order_value_by_store": AVERAGE_ORDER_VALUE_BY_STORE_SQL,
        "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY_SQL,
        "top_customers_per_store": TOP_CUSTOMERS_PER_STORE_SQL,
        "staff_sales_ranking": STAFF_SALES_RANKING_SQL,
        "running_daily_sales_by_store": RUNNING_DAILY_SALES_BY_STORE_SQL,
        "moving_average_daily_sales": MOVING_AVERAGE_DAILY_SALES_SQL,
        "catalog_price_deviation": CATALOG_PRICE_DEVIATION_SQL,
        "customer_rfm": CUSTOMER_RFM_SQL,
        "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL,
        "repeat_customer_rate_by_store": REPEAT_CUSTOMER_RATE_BY_STORE_SQL,
        "customers_without_orders": CUSTOMERS_WITHOUT_ORDERS_SQL,
        "duplicate_customer_emails": DUPLICATE_CUSTOMER_EMAILS_SQL,
        "customer_dedup_survivors": CUSTOMER_DEDUP_SURVIVORS_SQL,
        "late_shipments_by_store": LATE_SHIPMENTS_BY_STORE_SQL,
        "shipping_lead_time_by_store": SHIPPING_LEAD_TIME_BY_STORE_SQL,
        "order_status_summary": ORDER_STATUS_SUMMARY_SQL,
        "late_order_arrivals": LATE_ORDER_ARRIVALS_SQL,
        "stock_value_by_store": STOCK_VALUE_BY_STORE_SQL,
        "products_without_stock": PRODUCTS_WITHOUT_STOCK_SQL,
        "products_never_ordered": PRODUCTS_NEVER_ORDERED_SQL,
        "out_of_stock_in_demand": OUT_OF_STOCK_IN_DEMAND_SQL,
        "stock_cover_days": STOCK_COVER_DAYS_SQL,
        "basket_product_pairs": BASKET_PRODUCT_PAIRS_SQL,
        "sales_as_of": SALES_AS_OF_SQL,
        "time_to_next_order": TIME_TO_NEXT_ORDER_SQL,
        "unusual_sales_days": UNUSUAL_SALES_DAYS_SQL,
        "orders_upsert_latest": ORDERS_UPSERT_LATEST_SQL,
        "order_lines_upsert_latest": ORDER_LINES_UPSERT_LATEST_SQL,
        "orders_incremental_append": ORDERS_INCREMENTAL_APPEND_SQL,
        "report_export_csv": REPORT_EXPORT_CSV_SQL,
        "sql_adhoc": SQL_ADHOC_SQL,
        "staff_management_chain": STAFF_MANAGEMENT_CHAIN_SQL,
        "team_sales_rollup": TEAM_SALES_ROLLUP_SQL,
        "warehouse_refresh_abort": WAREHOUSE_REFRESH_ABORT_SQL,
        "report_batch": REPORT_BATCH_SQL,
        "order_line_corrections": ORDER_LINE_CORRECTIONS_SQL,
        "price_changes_by_product": PRICE_CHANGES_BY_PRODUCT_SQL,
        "stale_stock_by_store": STALE_STOCK_BY_STORE_SQL,
        "staff_inactivity_by_store": STAFF_INACTIVITY_BY_STORE_SQL,
    }
    out.update(RELATIONAL_SQL)
    for s in LOAD_ORDER:
        job = {"orders": "load_shop_orders", "order_items": "load_order_lines"}.get(s.name, f"load_{s.name}")
        out[job] = _load_sql(s.name)
    return out
