"""Report export to CSV, and ad-hoc SQL over the typed tables."""

from __future__ import annotations

import logging
import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from velomart.plans.reports import stock_by_store_product
from velomart.schema import LOAD_ORDER
from velomart.sources.csv import read_csv, write_csv

# An example of the ad-hoc SQL users run: orders and net sales per store and status.
EXAMPLE_SQL = """
SELECT s.store_name, o.order_status, count(DISTINCT o.order_id) AS orders,
       sum(i.quantity * i.list_price * (1 - i.discount)) AS net_sales
FROM orders o
JOIN stores s ON o.store_id = s.store_id
JOIN order_items i ON i.order_id = o.order_id
GROUP BY s.store_name, o.order_status
"""


# An example of a file of numbered reports; the last one fails, and says why.
EXAMPLE_REPORTS = """
-- 1. First customers
SELECT * FROM customers LIMIT 10;
-- 2. Line values
SELECT order_id, quantity * list_price AS value
FROM order_items ORDER BY value DESC;
-- 3. Low stock
WITH low AS (SELECT * FROM stocks WHERE quantity < 5)
SELECT product_id, '{5}' AS mark FROM low;
-- 4. Broken
SELECT no_such_column FROM stores;
"""

HEADING = re.compile(r"^--[ \t]*\d+\.(.*)$", re.MULTILINE)

LOG = logging.getLogger(__name__)


def run_sql(spark: SparkSession, t, text: str = EXAMPLE_SQL) -> DataFrame:
    """Run SQL text as written; the nine typed tables are temporary views under their names."""
    for spec in LOAD_ORDER:
        t[spec.name].createOrReplaceTempView(spec.name)
    return spark.sql(text.strip().rstrip(";"))


def numbered_reports(text: str) -> list[tuple[str, str]]:
    """Description and SQL of each report; a comment line with a number and a point starts one."""
    parts = HEADING.split(text)
    return [(description.strip(), sql.strip()) for description, sql in zip(parts[1::2], parts[2::2])]


def run_numbered_report(spark: SparkSession, t, text: str, number: int) -> DataFrame:
    """The rows of one report, counted from 1, under its own column names."""
    return run_sql(spark, t, numbered_reports(text)[number - 1][1])


def run_report_file(spark: SparkSession, t, text: str = EXAMPLE_REPORTS) -> DataFrame:
    """Run every report of a file to its end; a row for each says how many rows it has or why it failed."""
    out = []
    for number, (description, sql) in enumerate(numbered_reports(text), start=1):
        try:
            rows = Observation(f"sql report {number}")
            run_sql(spark, t, sql).observe(rows, F.count(F.lit(1)).alias("n")).write.format("noop").mode("overwrite").save()
            out.append((number, description, "ok", rows.get["n"], None))
        except (PySparkException, Py4JJavaError) as failure:
            LOG.warning("report %s, %s, failed: %s", number, description, failure)
            out.append((number, description, "failed", None, str(failure) or type(failure).__name__))
    return spark.createDataFrame(
        out, "number int, description string, status string, row_count bigint, error string"
    )


def export_report_csv(report: DataFrame, path: str) -> None:
    """Write a report as header CSV files, quoting as needed and trimming nothing.

    Every partition writes its own file in parallel; reading the folder back gives the
    report's rows. Sorted reports keep their order across the files' names.
    """
    write_csv(report, path)


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported stock report back: names as text, quantity as int."""
    return read_csv(spark, path, ["store_name", "product_name", "quantity"]).select(
        "store_name", "product_name", F.col("quantity").cast("int").alias("quantity")
    )


def export_stock_report(spark: SparkSession, t, path: str) -> DataFrame:
    export_report_csv(stock_by_store_product(t), path)
    return read_report_csv(spark, path)
