"""Small invented raw extracts written as Parquet, for tests of the load rules."""

from __future__ import annotations

import datetime as dt
import tempfile

RAW_SCHEMAS = {
    "brands": "brand_id bigint, brand_name string",
    "categories": "category_id bigint, category_name string",
    "products": "product_id bigint, product_name string, brand_id bigint, category_id bigint, model_year int, list_price string",
    "customers": "customer_id bigint, first_name string, last_name string, phone string, email string, street string, city string, state string, zip_code string",
    "stores": "store_id bigint, store_name string, phone string, email string, street string, city string, state string, zip_code string",
    "staffs": "staff_id bigint, first_name string, last_name string, email string, phone string, active string, store_id bigint, manager_id string",
    "shop_orders": "order_id bigint, customer_id bigint, order_status int, order_date string, required_date string, shipped_date string, store_id bigint, staff_id bigint, extracted_at timestamp_ntz",
    "order_lines": "order_id bigint, item_id bigint, product_id bigint, quantity int, list_price string, discount string, extracted_at timestamp_ntz",
    "stocks": "store_id bigint, product_id bigint, quantity int",
}

T0 = dt.datetime(2023, 5, 2, 1, 0, 0)


def write_raw(spark, tables: dict[str, list[tuple]], files: int = 1) -> str:
    """Write each table's rows, in order, as `<name>.parquet` under a fresh folder."""
    root = tempfile.mkdtemp(prefix="velomart-raw-")
    for name, rows in tables.items():
        if files == 1:
            df = spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1)
        else:
            # Contiguous slices, one per file, so file order is row order.
            df = spark.createDataFrame(spark.sparkContext.parallelize(rows, files), RAW_SCHEMAS[name])
        df.write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root


def store(i, name="Shop"):
    return (i, name, None, None, None, "Town", "ST", "01234")


def staff(i, store_id=1, active="1", manager=None):
    return (i, "Ann", "Lee", f"s{i}@x.example", None, active, store_id, manager)
