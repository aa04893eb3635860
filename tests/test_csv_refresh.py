"""A refresh from header CSV extracts: columns bound by name, absent serial keys numbered."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from velomart.plans.loading import Warehouse, refresh, warehouse
from velomart.session import scratch_path

# Invented extracts, named after the typed tables. Headers are reordered, order_items has
# no item_id column (a serial key), stores carries a column no table has, and numbers
# arrive as text.
FILES = {
    "brands": "brand_name,brand_id\nAcme,1\n,2\n",
    "categories": "category_id,category_name\n1,Bikes\n",
    "products": 'product_id,product_name,brand_id,category_id,model_year,list_price\n1,"Wheel 16"" kit",1,1,2022,100\n2,Bell,1,1,2022,5.005\n3,Pump,x,1,2022,9\n',
    "customers": "customer_id,first_name,last_name,phone,email,street,city,state,zip_code\n1,Ann,Lee,,a@x.example,1 Main St ,Oakbrook,NV,01234\n",
    "stores": "store_id,store_name,phone,email,street,city,state,zip_code,fax\n1,Shop,,,,Oakbrook,NV,01234,555\n",
    "staffs": "staff_id,first_name,last_name,email,phone,active,store_id,manager_id\n10,Bo,Ng,b@x.example,,1,,NULL\n",
    "orders": "order_id,customer_id,order_status,order_date,required_date,shipped_date,store_id,staff_id\n100,1,4,2023-05-01,2023-05-04,2023-05-02,,10\n",
    "order_items": "order_id,product_id,quantity,list_price,discount\n100,1,2,100,0.1\n100,2,1.0,5.01,0\n100,1,x,1,0\n",
}


def test_refresh_from_csv_extracts(spark):
    raw = tempfile.mkdtemp(prefix="velomart-csv-raw-")
    for name, text in FILES.items():
        with open(f"{raw}/{name}.csv", "w", encoding="utf-8") as f:
            f.write(text)
    target = scratch_path(spark, "csv-refresh")
    result = {r["table_name"]: (r["status"], r["loaded"], r["rejected"]) for r in refresh(spark, raw, target).collect()}
    assert result["brands"] == ("loaded", 1, 1)
    assert result["stores"] == ("failed", 0, 1)
    assert result["stocks"] == ("skipped", 0, 0)
    wh = Warehouse(spark, target)
    products = {r["product_id"]: (r["product_name"], r["list_price"]) for r in wh["products"].collect()}
    assert products == {1: ('Wheel 16" kit', Decimal("100.00")), 2: ("Bell", Decimal("5.01"))}
    # Product 3 names brand "x": a type failure, not a missing reference.
    rej = {r["product_id"]: r["reasons"] for r in wh.rejected("products").collect()}
    assert rej == {"3": ["type:brand_id"]}
    lines = sorted((r["item_id"], r["product_id"], r["quantity"]) for r in wh["order_items"].collect())
    assert lines == [(1, 1, 2), (2, 2, 1)]
    customers = wh["customers"].collect()
    assert customers[0]["zip_code"] == "01234" and customers[0]["street"] == "1 Main St "


def test_csv_positions_follow_line_order_across_blocks(spark):
    from velomart.sources.raw import read_positioned_csv

    d = tempfile.mkdtemp(prefix="velomart-csv-blocks-")
    for name, start in (("a.csv", 0), ("b.csv", 5000)):
        with open(f"{d}/{name}", "w") as f:
            f.write("id,text\n")
            for i in range(start, start + 5000):
                f.write(f"{i},row {i} with some padding text\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = read_positioned_csv(spark, d)
        assert df.rdd.getNumPartitions() > 4
        rows = [(r["row_number"], int(r["id"])) for r in df.select("row_number", "id").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(rows) == [(i + 1, i) for i in range(10000)]


def test_files_bind_by_their_own_header_and_encoding(spark):
    # Invented customers in two files; the stores file is no CSV that names known columns, the brands file is no Parquet.
    raw = tempfile.mkdtemp(prefix="velomart-csv-mixed-")
    os.makedirs(f"{raw}/customers.csv")
    with open(f"{raw}/customers.csv/1.csv", "w", encoding="utf-8") as f:
        f.write('customer_id,first_name,last_name,email,street\n1,Zoë,Lee,z@x.example,"1 Main St\nFlat 2"\n')
    with open(f"{raw}/customers.csv/2.csv", "w", encoding="iso-8859-1") as f:
        f.write("email,last_name,first_name,customer_id\nj@x.example,Peña,José,2\n")
    with open(f"{raw}/brands.parquet", "w") as f:
        f.write("this is not a Parquet file")
    with open(f"{raw}/categories.csv", "w") as f:
        f.write("category_id,category_name\n1,Bikes\n")
    target = scratch_path(spark, "csv-mixed")
    result = {r["table_name"]: (r["status"], r["loaded"]) for r in refresh(spark, raw, target).collect()}
    assert result["brands"] == ("failed", 0)
    assert result["categories"] == ("loaded", 1)
    got = [(r["first_name"], r["last_name"], r["street"]) for r in Warehouse(spark, target)["customers"].sort("customer_id").collect()]
    assert got == [("Zoë", "Lee", "1 Main St\nFlat 2"), ("José", "Peña", None)]


def test_unchanged_extracts_are_not_loaded_again(spark):
    raw = tempfile.mkdtemp(prefix="velomart-csv-again-")
    with open(f"{raw}/brands.csv", "w") as f:
        f.write("brand_id,brand_name\n1,Acme\n")
    first = warehouse(spark, raw)
    assert warehouse(spark, raw).target == first.target
    with open(f"{raw}/brands.csv", "a") as f:
        f.write("2,Bolt\n")
    assert warehouse(spark, raw)["brands"].count() == 2


def test_lines_are_not_sorted_to_tell_files_apart(spark):
    # Invented files, two of which have the same header.
    from velomart.sources import csv

    d = tempfile.mkdtemp(prefix="velomart-csv-kinds-")
    for name, text in {"a": "x,y\n1,2\n", "b": "y,x\n2,1\n", "c": "x,y\n0,0\n"}.items():
        with open(f"{d}/{name}.csv", "w") as f:
            f.write(text)
    kinds = csv._file_kinds(spark, d)
    assert sorted([os.path.basename(f) for f in files] for files in kinds.values()) == [["a.csv", "c.csv"], ["b.csv"]]
    assert "SortAggregate" not in csv._files(spark, d)._jdf.queryExecution().executedPlan().toString()
