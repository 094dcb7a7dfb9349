"""Streaming versions of the feed jobs: load, daily totals, batch KPIs, alerts.

The feed arrives as files in a landing folder.  Each job reads them with the
declared feed schema, keeps its progress in a checkpoint folder, and writes
its results so that a restart from the checkpoint neither loses nor repeats a
line:

* the load appends through the warehouse's load log (``plans.feed``), keyed by
  the micro-batch id, so a replayed micro-batch rewrites its own partitions;
* aggregations keep their groups in the state store and write each
  micro-batch's complete result as a new version folder, so readers always see
  a whole version and a replay rewrites the same one;
* alerts go to the file sink, whose own log makes appends exactly once.

Groups are days or feed batches, bounded by the calendar and the delivery
schedule, so complete-mode state stays small however many lines arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.calendar import sale_day
from tillstar.functions.money import money_total
from tillstar.functions.rows import all_present
from tillstar.plans import feed
from tillstar.schemas import FEED_COLUMNS, FEED_SCHEMA, STAGING_COLUMNS
from tillstar.sources.storage import child_names, new_folder, path_exists


def feed_stream(
    spark: SparkSession,
    landing: str,
    file_glob: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the feed files of a landing folder, oldest first.

    ``file_glob`` restricts which files belong to the feed;
    ``files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(landing).select(FEED_COLUMNS)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _start(df: DataFrame, checkpoint: str, mode: str, handler) -> StreamingQuery:
    return (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )


def _keep_checkpoint(spark: SparkSession, location: str, checkpoint: str) -> None:
    path = f"{location}/stream_checkpoint"
    if not path_exists(spark, path):
        spark.createDataFrame([(checkpoint,)], "checkpoint string").write.parquet(path)
    elif (first := spark.read.parquet(path).first().checkpoint) != checkpoint:
        raise ValueError(f"{location} is loaded by the stream with checkpoint {first}, not {checkpoint}")


def load_feed(lines: DataFrame, location: str, checkpoint: str) -> None:
    """Append every streamed line to the appendable warehouse at ``location``.

    Each micro-batch is one load; its id is the micro-batch id plus one, so
    load 0 stays free for an initial build.  A new checkpoint would count its
    micro-batches from the start again and lose lines as already loaded, so a
    warehouse takes the one checkpoint that it was first loaded with.  Each
    micro-batch is stored before it is loaded, so that its size is known and
    its lines are dealt to enough tasks.
    """
    _keep_checkpoint(lines.sparkSession, location, checkpoint)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select(*STAGING_COLUMNS, "batch_no", F.lit(epoch_id + 1).cast("bigint").alias("load_id"))
        path = new_folder(rows.sparkSession, "micro_batch")
        rows.write.parquet(path)
        feed.append_lines(rows.sparkSession.read.schema(rows.schema).parquet(path), location)

    _run(_start(lines, checkpoint, "append", apply))


def loaded_lines(spark: SparkSession, location: str) -> DataFrame:
    """The lines the warehouse holds, with their natural attributes restored."""
    wh = feed.read_appendable(spark, location)
    return (
        wh.fact.join(wh.customers, "customer_key")
        .join(wh.products, "product_key")
        .join(wh.dates.select("date_key", F.col("full_date").alias("sale_day")), "date_key")
        .select(
            "batch_no",
            "transaction_id",
            "sale_day",
            "customer_id",
            "gender",
            "age",
            "product_category",
            "quantity",
            "price_per_unit",
            "total_amount",
        )
    )


def _write_version(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/version={epoch_id:012d}")

    return write


def latest_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete result written by a versioned aggregation."""
    versions = sorted(n for n in child_names(spark, path) if n.startswith("version="))
    if not versions:
        raise FileNotFoundError(f"no result written under {path}")
    return spark.read.parquet(f"{path}/{versions[-1]}")


def daily_sales_totals(lines: DataFrame) -> DataFrame:
    """Sales and units per sale day of the loadable lines; late lines update their day."""
    return (
        lines.where(all_present())
        .groupBy(sale_day("sale_date").alias("full_date"))
        .agg(
            money_total(F.sum("total_amount")).alias("total_sales"),
            F.sum(F.col("quantity").cast("bigint")).alias("total_quantity_sold"),
        )
    )


def stream_daily_sales(lines: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Keep daily totals of the streamed feed up to date; return the latest."""
    _run(_start(daily_sales_totals(lines), checkpoint, "complete", _write_version(sink)))
    return latest_version(lines.sparkSession, sink).orderBy("full_date")


def batch_totals(lines: DataFrame) -> DataFrame:
    """Per feed batch: sales and transaction lines of its loadable lines, NULL and 0 if it has none."""
    loadable = lambda c: F.when(all_present(), F.col(c))
    return lines.groupBy("batch_no").agg(
        F.sum(loadable("total_amount")).alias("batch_sales"), F.count(loadable("transaction_id")).alias("batch_transactions")
    )


def with_cumulative_sales(totals: DataFrame) -> DataFrame:
    """Running sales over batches; the frame has one row per feed batch."""
    upto = F.sum("batch_sales").over(Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, 0))
    return totals.select(
        "batch_no",
        money_total("batch_sales").alias("batch_sales"),
        F.col("batch_transactions").cast("bigint"),
        money_total(upto).alias("cumulative_sales"),
    ).orderBy("batch_no")


def stream_kpi_totals(lines: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Keep per-batch sales and transactions of the streamed feed; add running sales."""
    _run(_start(batch_totals(lines), checkpoint, "complete", _write_version(sink)))
    return with_cumulative_sales(latest_version(lines.sparkSession, sink))


def historical_statistics(fact: DataFrame) -> tuple[float | None, float | None]:
    """Mean and sample standard deviation of the historical line amounts."""
    row = fact.agg(
        F.avg(F.col("total_amount").cast("double")).alias("mean"),
        F.stddev_samp(F.col("total_amount").cast("double")).alias("sd"),
    ).first()
    return row.mean, row.sd


def outlier_alerts(lines: DataFrame, mean: float | None, stddev: float | None, k: float = 3.0) -> DataFrame:
    """Lines whose amount lies more than ``k`` deviations from the historical mean."""
    if mean is None or not stddev:
        return lines.where(F.lit(False)).select(
            "batch_no", "file_name", "transaction_id", "total_amount", F.lit(None).cast("double").alias("z_score")
        )
    amount = F.col("total_amount").cast("double")
    return lines.where(
        F.col("total_amount").isNotNull() & (F.abs(amount - F.lit(mean)) > F.lit(k * stddev))
    ).select(
        "batch_no",
        "file_name",
        "transaction_id",
        "total_amount",
        ((amount - F.lit(mean)) / F.lit(stddev)).alias("z_score"),
    )


def stream_outlier_alerts(
    lines: DataFrame, fact: DataFrame, sink: str, checkpoint: str, k: float = 3.0
) -> DataFrame:
    """Write an alert for every streamed line far from the historical amounts."""
    mean, sd = historical_statistics(fact)
    query = (
        outlier_alerts(lines, mean, sd, k)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return lines.sparkSession.read.parquet(sink)


# DuckDB statements of the streams' final results over the whole feed.
_PRESENT = (
    "customer_id IS NOT NULL AND gender IS NOT NULL AND age IS NOT NULL "
    "AND product_category IS NOT NULL AND sale_date IS NOT NULL"
)

STREAM_FEED_LOAD_SQL = f"""
SELECT batch_no, transaction_id, CAST(sale_date AS DATE) AS sale_day, customer_id, gender, age,
       product_category, quantity, price_per_unit, total_amount
FROM sales_feed WHERE {_PRESENT}
"""

STREAM_DAILY_SALES_SQL = f"""
SELECT CAST(sale_date AS DATE) AS full_date, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_sales,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity_sold
FROM sales_feed WHERE {_PRESENT} GROUP BY 1 ORDER BY 1
"""

STREAM_KPI_TOTALS_SQL = f"""
WITH b AS (
  SELECT batch_no, SUM(total_amount) FILTER (WHERE {_PRESENT}) AS s,
         COUNT(transaction_id) FILTER (WHERE {_PRESENT}) AS n
  FROM sales_feed GROUP BY batch_no
)
SELECT batch_no, CAST(s AS DECIMAL(38,2)) AS batch_sales, CAST(n AS BIGINT) AS batch_transactions,
       CAST(SUM(s) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2))
         AS cumulative_sales
FROM b ORDER BY batch_no
"""

STREAM_OUTLIER_ALERTS_SQL = f"""
WITH ref AS (
  SELECT AVG(CAST(total_amount AS DOUBLE)) AS m, STDDEV_SAMP(CAST(total_amount AS DOUBLE)) AS sd
  FROM stg_sales WHERE {_PRESENT} AND total_amount IS NOT NULL
)
SELECT batch_no, file_name, transaction_id, total_amount, (CAST(total_amount AS DOUBLE) - m) / sd AS z_score
FROM sales_feed CROSS JOIN ref
WHERE total_amount IS NOT NULL AND ABS(CAST(total_amount AS DOUBLE) - m) > 3 * sd
"""
