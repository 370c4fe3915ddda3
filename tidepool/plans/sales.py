"""Jobs over the sales feed: ``date,month,category,product,profit`` lines.

Arrival order is ``seq``.  Months, categories and products are compared
exactly as written, so dirty variants (``june``, ``June ``) are their own
groups.  Sums are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.lines import format_pair, parse_sales, timestamp_to_millis
from tidepool.operators.ordered import Running, order_splits, running
from tidepool.operators.windows import tumbling, window_bounds
from tidepool.sources.tables import read_table

# English month names in calendar order, for checking a line's month field
# against its date.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]


def sales_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sales_feed")


def validated_from(feed: DataFrame) -> DataFrame:
    """Every line with its typed fields or rejection reason."""
    return parse_sales(feed)


def valid_from(feed: DataFrame) -> DataFrame:
    return validated_from(feed).filter(F.col("reason").isNull())


def sales_lines_validated(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per line: typed fields for good lines, a reason for bad ones."""
    return (validated_from(sales_feed(spark, base_dir))
            .select("seq", "feed", "month", "category", "product", "profit", "reason"))


def avg_profit_per_month_from(feed: DataFrame, carry: DataFrame | None = None) -> DataFrame:
    """Running average profit per month, one row per valid line, in seq order.

    ``carry`` continues from earlier input (``month, total, n``)."""
    valid = valid_from(feed)
    out = running(valid, ["month"], ["seq"],
                  Running(sums={"total": "profit"}, count="n"),
                  splits=order_splits(feed, "seq"), carry=carry)
    return out.select("seq", "month",
                      (F.col("total").cast("double") / F.col("n")).alias("avg_profit"))


def avg_profit_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return avg_profit_per_month_from(sales_feed(spark, base_dir))


def avg_profit_lines(result: DataFrame) -> DataFrame:
    """The result as text lines ``(month,avg_profit)``."""
    return result.select(format_pair(F.col("month"), F.col("avg_profit")).alias("value"))


def profit_every_n_from(feed: DataFrame, every: int = 5,
                        carry: DataFrame | None = None) -> DataFrame:
    """At every ``every``-th valid line of a month: the month's cumulative
    profit and count so far, with the month's first category and product.
    Counts never reset; a month's trailing lines emit nothing."""
    valid = valid_from(feed)
    out = running(valid, ["month"], ["seq"],
                  Running(sums={"total_profit": "profit"}, count="line_count",
                          firsts=["category", "product"]),
                  splits=order_splits(feed, "seq"), carry=carry)
    return (out.filter(F.col("line_count") % every == 0)
            .select("seq", "month", F.col("first_category").alias("category"),
                    F.col("first_product").alias("product"), "total_profit", "line_count"))


def profit_every_fifth_line(spark: SparkSession, base_dir: str) -> DataFrame:
    return profit_every_n_from(sales_feed(spark, base_dir), 5)


def profit_by_arrival_window_from(feed: DataFrame, size="2 seconds") -> DataFrame:
    """Per processing-time window (``arrived_at``) and month: profit sum, line
    count and the category and product of the group's earliest line."""
    valid = valid_from(feed).withColumn("_ms", timestamp_to_millis(F.col("arrived_at")))
    win = tumbling(valid, "_ms", size)
    agg = (win.groupBy("window_start_ms", "window_end_ms", "month")
           .agg(F.min_by(F.struct("category", "product"), F.col("seq")).alias("_first"),
                F.sum("profit").alias("total_profit"),
                F.count(F.lit(1)).alias("line_count")))
    return (window_bounds(agg)
            .select("window_start", "window_end", "month",
                    F.col("_first.category").alias("category"),
                    F.col("_first.product").alias("product"),
                    "total_profit", "line_count"))


def profit_by_arrival_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return profit_by_arrival_window_from(sales_feed(spark, base_dir))


def month_profit_summary_from(feed: DataFrame) -> DataFrame:
    """Final total, count and average per month (partial aggregation first)."""
    return (valid_from(feed).groupBy("month")
            .agg(F.sum("profit").alias("total_profit"),
                 F.count(F.lit(1)).alias("line_count"))
            .withColumn("avg_profit",
                        F.col("total_profit").cast("double") / F.col("line_count")))


def month_profit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return month_profit_summary_from(sales_feed(spark, base_dir))


# A sale date is written dd-MM-yyyy with exactly these digit counts.
DATE_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"


def _sale_date(text):
    return F.when(text.rlike(DATE_SHAPE), F.try_to_date(text, "dd-MM-yyyy"))


def profit_per_day_category_from(feed: DataFrame) -> DataFrame:
    """Profit and count per sale date and category; undated lines are left out."""
    dated = valid_from(feed).withColumn("sale_date", _sale_date(F.col("sale_date_text")))
    return (dated.filter(F.col("sale_date").isNotNull())
            .groupBy("sale_date", "category")
            .agg(F.sum("profit").alias("total_profit"),
                 F.count(F.lit(1)).alias("line_count")))


def profit_per_day_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return profit_per_day_category_from(sales_feed(spark, base_dir))


def sales_month_mismatch_from(feed: DataFrame) -> DataFrame:
    """Valid lines whose date is not a real date or whose month field is not
    the English name of the date's month (compared exactly)."""
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    dated = valid_from(feed).withColumn("_date", _sale_date(F.col("sale_date_text")))
    expected = F.element_at(names, F.month("_date"))
    return (dated.filter(F.col("_date").isNull() | (F.col("month") != expected))
            .select("seq", F.col("sale_date_text").alias("date_text"), "month"))


def sales_month_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_month_mismatch_from(sales_feed(spark, base_dir))


# The default fold: sum the profit and count the lines, keeping the first
# line's category and product (the accumulator is the left argument).
SALES_FOLD_SCHEMA = "total_profit long, line_count long, category string, product string"


def _sales_lift(row):
    return (int(row["profit"]), 1, row["category"], row["product"])


def _sales_combine(acc, new):
    return (acc[0] + new[0], acc[1] + new[1], acc[2], acc[3])


def arrival_order_fold_from(feed: DataFrame, lift=_sales_lift, combine=_sales_combine,
                            acc_schema: str = SALES_FOLD_SCHEMA,
                            carry: DataFrame | None = None) -> DataFrame:
    """Fold each month's valid lines in seq order with ``combine``, emitting
    the running accumulator per line; ``carry`` continues each month from
    an earlier accumulator."""
    from pyspark.sql import types as T
    from tidepool.operators.fold import fold_in_order
    schema = T._parse_datatype_string(acc_schema)
    return fold_in_order(valid_from(feed), ["month"], ["seq"], ["profit", "category", "product"],
                         lift, combine, schema, splits=order_splits(feed, "seq"), carry=carry)


def arrival_order_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    return arrival_order_fold_from(sales_feed(spark, base_dir)).select(
        "seq", "month", "total_profit", "line_count", "category", "product")


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above compute, used by the tests to check them on real tables.
_VALID_SALES_CTE = """
sales_split AS (
  SELECT seq, feed, arrived_at, line, string_split(line, ',') AS f FROM sales_feed),
sales_checked AS (
  SELECT *, CASE WHEN regexp_full_match(trim(f[5], ' '), '[+-]?[0-9]+')
                 THEN TRY_CAST(trim(f[5], ' ') AS INTEGER) END AS p FROM sales_split),
sales_valid AS (
  SELECT seq, feed, arrived_at, f[1] AS date_text, f[2] AS month, f[3] AS category,
         f[4] AS product, p AS profit
  FROM sales_checked WHERE line <> '' AND len(f) >= 5 AND p IS NOT NULL)"""

SALES_LINES_VALIDATED_SQL = f"""
WITH {_VALID_SALES_CTE},
r AS (SELECT *, CASE WHEN line = '' THEN 'empty' WHEN len(f) < 5 THEN 'too_few_fields'
                     WHEN p IS NULL THEN 'bad_profit' END AS reason FROM sales_checked)
SELECT seq, feed,
       CASE WHEN reason IS NULL THEN f[2] END AS month,
       CASE WHEN reason IS NULL THEN f[3] END AS category,
       CASE WHEN reason IS NULL THEN f[4] END AS product,
       CASE WHEN reason IS NULL THEN p END AS profit, reason
FROM r"""

AVG_PROFIT_PER_MONTH_SQL = f"""
WITH {_VALID_SALES_CTE}
SELECT seq, month, CAST(sum(profit) OVER w AS DOUBLE) / count(*) OVER w AS avg_profit
FROM sales_valid
WINDOW w AS (PARTITION BY month ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

PROFIT_EVERY_FIFTH_LINE_SQL = f"""
WITH {_VALID_SALES_CTE},
r AS (SELECT seq, month, first_value(category) OVER w AS category,
             first_value(product) OVER w AS product,
             CAST(sum(profit) OVER w AS BIGINT) AS total_profit, count(*) OVER w AS line_count
      FROM sales_valid
      WINDOW w AS (PARTITION BY month ORDER BY seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT * FROM r WHERE line_count % 5 = 0"""

ARRIVAL_ORDER_FOLD_SQL = f"""
WITH {_VALID_SALES_CTE}
SELECT seq, month, CAST(sum(profit) OVER w AS BIGINT) AS total_profit,
       count(*) OVER w AS line_count, first_value(category) OVER w AS category,
       first_value(product) OVER w AS product
FROM sales_valid
WINDOW w AS (PARTITION BY month ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

PROFIT_BY_ARRIVAL_WINDOW_SQL = f"""
WITH {_VALID_SALES_CTE},
r AS (SELECT *, (epoch_us(arrived_at) // 1000) - ((epoch_us(arrived_at) // 1000) % 2000) AS ws
      FROM sales_valid)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 2000) * 1000) AS window_end,
       month, arg_min(category, seq) AS category, arg_min(product, seq) AS product,
       CAST(sum(profit) AS BIGINT) AS total_profit, count(*) AS line_count
FROM r GROUP BY ws, month"""

MONTH_PROFIT_SUMMARY_SQL = f"""
WITH {_VALID_SALES_CTE}
SELECT month, CAST(sum(profit) AS BIGINT) AS total_profit, count(*) AS line_count,
       CAST(sum(profit) AS DOUBLE) / count(*) AS avg_profit
FROM sales_valid GROUP BY month"""

PROFIT_PER_DAY_CATEGORY_SQL = f"""
WITH {_VALID_SALES_CTE},
r AS (SELECT *, CASE WHEN regexp_full_match(date_text, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
                     THEN CAST(try_strptime(date_text, '%d-%m-%Y') AS DATE) END AS sale_date
      FROM sales_valid)
SELECT sale_date, category, CAST(sum(profit) AS BIGINT) AS total_profit, count(*) AS line_count
FROM r WHERE sale_date IS NOT NULL GROUP BY sale_date, category"""

SALES_MONTH_MISMATCH_SQL = f"""
WITH {_VALID_SALES_CTE},
r AS (SELECT *, CASE WHEN regexp_full_match(date_text, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
                     THEN CAST(try_strptime(date_text, '%d-%m-%Y') AS DATE) END AS d
      FROM sales_valid)
SELECT seq, date_text, month FROM r WHERE d IS NULL OR month <> monthname(d)"""


def write_sales_lines(spark: SparkSession, base_dir: str, table_path: str,
                      quarantine_path: str) -> None:
    """Valid sales lines to a typed table, rejected lines with their reason to
    a quarantine folder."""
    from tidepool.sinks.files import write_validated
    write_validated(validated_from(sales_feed(spark, base_dir)),
                    ["seq", "feed", "month", "category", "product", "profit"], table_path,
                    quarantine_path, ["seq", "feed", "arrived_at", "line", "reason"])


def write_avg_profit_lines(spark: SparkSession, base_dir: str, lines_path: str,
                           quarantine_path: str) -> None:
    """Running averages as ``(month,avg)`` text lines into a new folder (fails
    if it exists), and rejected lines into a quarantine folder."""
    from tidepool.sinks.files import write_lines, write_quarantine
    feed = sales_feed(spark, base_dir)
    write_lines(avg_profit_lines(avg_profit_per_month_from(feed)), lines_path)
    write_quarantine(validated_from(feed).filter(F.col("reason").isNotNull())
                     .select("seq", "feed", "arrived_at", "line", "reason"), quarantine_path)
