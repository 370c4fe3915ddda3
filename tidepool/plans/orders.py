"""Jobs over the pizza order feed.

An order appears once per status it reaches (and sometimes twice with the
same status).  Arrival order is ``seq``; event time is ``place_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.schemas import stored_schema
from tidepool.operators.ordered import order_splits
from tidepool.operators.windows import on_time, tumbling, window_bounds, with_watermark
from tidepool.functions.lines import timestamp_to_millis
from tidepool.sinks.files import enforce_schema, write_parquet
from tidepool.session import new_run_dir
from tidepool.sources.tables import read_table

ORDER_COLUMNS = ["seq", "order_id", "place_time", "addr_lon", "addr_lat", "pizza_type", "status"]


def pizza_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pizza_orders")


def shipped_from(orders: DataFrame, status: str = "Shipped",
                 disorder="100 seconds") -> DataFrame:
    """Rows whose status equals ``status`` exactly.  On a stream, event time
    is ``place_time`` with the given disorder allowance; a filter drops no
    row as late."""
    if orders.isStreaming:
        orders = orders.withWatermark("place_time", disorder)
    return orders.filter(F.col("status") == status).select(*ORDER_COLUMNS)


def shipped_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return shipped_from(pizza_orders(spark, base_dir))


def orders_per_minute_from(orders: DataFrame, size="1 minute",
                           delay="100 seconds") -> DataFrame:
    """Distinct orders per minute of place time and pizza type, leaving out
    rows whose window had closed (by the watermark) when they arrived."""
    timed = orders.withColumn("_ms", timestamp_to_millis(F.col("place_time")))
    marked = with_watermark(timed, ["seq"], "_ms", delay, splits=order_splits(orders, "seq"))
    win = tumbling(marked, "_ms", size)
    counted = win.filter(on_time(F.col("window_end_ms"), F.col("watermark_ms")))
    per_order = counted.select("window_start_ms", "window_end_ms", "pizza_type", "order_id").distinct()
    agg = (per_order.groupBy("window_start_ms", "window_end_ms", "pizza_type")
           .agg(F.count(F.lit(1)).alias("orders")))
    return window_bounds(agg).select("window_start", "window_end", "pizza_type", "orders")


def orders_per_minute_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders_per_minute_from(pizza_orders(spark, base_dir))


def order_status_from(orders: DataFrame) -> DataFrame:
    """Current state per order: the row with the largest seq among rows with a
    status, plus the number of such rows."""
    latest = F.struct("status", "place_time", "addr_lon", "addr_lat", "pizza_type", "seq")
    return (orders.filter(F.col("status").isNotNull())
            .groupBy("order_id")
            .agg(F.max_by(latest, F.col("seq")).alias("_last"),
                 F.count(F.lit(1)).alias("updates"))
            .select("order_id", "_last.status", "_last.place_time", "_last.addr_lon",
                    "_last.addr_lat", "_last.pizza_type", "updates",
                    F.col("_last.seq").alias("last_seq")))


def order_status_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_status_from(pizza_orders(spark, base_dir))


def typed_roundtrip_from(spark: SparkSession, orders: DataFrame, schemas: DataFrame,
                         path: str) -> DataFrame:
    """Write ``orders`` as Parquet typed by stored schema ``pizza_order`` v1
    and read back what was written.  A row that does not fit (a null in a
    required field, a value that does not cast) fails the write."""
    schema = stored_schema(schemas, "pizza_order", 1)
    write_parquet(enforce_schema(orders, schema), path)
    return spark.read.schema(schema).parquet(path)


def typed_parquet_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed_roundtrip_from(spark, pizza_orders(spark, base_dir),
                                read_table(spark, base_dir, "record_schemas"),
                                new_run_dir(spark, "typed-orders"))


# Reference SQL (DuckDB, tables as views under their names).
SHIPPED_ORDERS_SQL = """
SELECT seq, order_id, place_time, addr_lon, addr_lat, pizza_type, status
FROM pizza_orders WHERE status = 'Shipped'"""

ORDERS_PER_MINUTE_BY_TYPE_SQL = """
WITH m AS (SELECT *, epoch_us(place_time) // 1000 AS ms FROM pizza_orders),
w AS (SELECT *, max(ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - 100000 AS wm,
             ms - (((ms % 60000) + 60000) % 60000) AS ws FROM m)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       pizza_type, count(DISTINCT order_id) AS orders
FROM w WHERE wm IS NULL OR ws + 60000 > wm GROUP BY ws, pizza_type"""

ORDER_STATUS_UPSERT_SQL = """
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) AS rn,
         count(*) OVER (PARTITION BY order_id) AS updates
  FROM pizza_orders WHERE status IS NOT NULL)
SELECT order_id, status, place_time, addr_lon, addr_lat, pizza_type, updates, seq AS last_seq
FROM s WHERE rn = 1"""

TYPED_PARQUET_ROUNDTRIP_SQL = """
SELECT order_id, place_time, addr_lon, addr_lat, CAST(pizza_type AS INTEGER) AS pizza_type, status
FROM pizza_orders"""


# The statuses an order passes through, in order.
LIFECYCLE = ["Inprocess", "Shipped", "Delivered"]


def order_lifecycle_from(orders: DataFrame) -> DataFrame:
    """Per order: the arrival (seq) of the first row of each status, how many
    rows it sent, and whether its statuses first arrived in lifecycle order.

    Status text must match exactly; other spellings are counted in ``rows``
    only.  One grouped aggregate with conditional minimums."""
    firsts = [F.min(F.when(F.col("status") == s, F.col("seq"))).alias(f"first_{s.lower()}_seq")
              for s in LIFECYCLE]
    agg = orders.groupBy("order_id").agg(*firsts, F.count(F.lit(1)).alias("rows"))
    seen = [F.col(f"first_{s.lower()}_seq") for s in LIFECYCLE]
    # in order: every status seen arrives after every earlier status seen
    pairs = [F.coalesce(a < b, F.lit(True)) for i, a in enumerate(seen) for b in seen[i + 1:]]
    in_order = pairs[0]
    for p in pairs[1:]:
        in_order = in_order & p
    return agg.withColumn("in_order", in_order)


def order_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_lifecycle_from(pizza_orders(spark, base_dir))


ORDER_LIFECYCLE_SQL = """
WITH f AS (
  SELECT order_id, min(seq) FILTER (WHERE status = 'Inprocess') AS a,
         min(seq) FILTER (WHERE status = 'Shipped') AS b,
         min(seq) FILTER (WHERE status = 'Delivered') AS c, count(*) AS rows
  FROM pizza_orders GROUP BY order_id)
SELECT order_id, a AS first_inprocess_seq, b AS first_shipped_seq, c AS first_delivered_seq, rows,
       coalesce(a < b, true) AND coalesce(a < c, true) AND coalesce(b < c, true) AS in_order
FROM f"""
