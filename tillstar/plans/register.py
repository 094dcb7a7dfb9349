"""Current sale lines kept from the registers' numbered deliveries.

Registers deliver versions of sale lines: corrections raise a line's ``revision``,
cancellations mark it ``voided``, and files can arrive late, twice or out of order.
The stored table keeps the newest version of every line, cancelled ones too, so that
an older version that arrives later finds it and changes nothing.

Lines lie in buckets by a hash of their id.  A merge reads and rewrites only the
buckets that new deliveries touch.  It writes them beside the old ones under its own
``merge_id`` and then commits them in a log, so readers see each bucket's newest
committed state and a merge that was broken off leaves no trace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.schemas import REGISTER_SCHEMA, STAGING_COLUMNS
from tillstar.sources.storage import ensure_checkpoint_dir, path_exists
from tillstar.sources.tables import replace_partitions

LINES, DELIVERIES, BUCKETS = "lines", "_deliveries", "_buckets"
LINE_COLUMNS = ["line_id", "revision", "voided"] + STAGING_COLUMNS
DELIVERY = ["file_name", "delivered_at"]

_LINE_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in REGISTER_SCHEMA.fields if f.name in LINE_COLUMNS)
_SCHEMAS = {
    LINES: f"{_LINE_DDL}, merge_id int, bucket int",
    DELIVERIES: "file_name string, delivered_at timestamp_ntz, merge_id int",
    BUCKETS: "bucket int, merge_id int",
}


def newest_versions(versions: DataFrame) -> DataFrame:
    """One row per line: the version with the highest revision.

    Where rows of that revision differ, the greatest by (voided, the nine staging
    columns) counts, NULL being lowest.  Versions are compared before the shuffle, so
    a line with very many of them sends one from each task.
    """
    newest = F.max(F.struct(*LINE_COLUMNS[1:]))
    return versions.groupBy("line_id").agg(newest.alias("newest")).select("line_id", "newest.*")


def _stored(spark: SparkSession, location: str, table: str) -> DataFrame:
    path = f"{location}/{table}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], _SCHEMAS[table])
    return spark.read.schema(_SCHEMAS[table]).parquet(path)


def stored_versions(spark: SparkSession, location: str) -> DataFrame:
    """The newest version of every line, cancelled lines included, with its ``bucket``."""
    latest = _stored(spark, location, BUCKETS).groupBy("bucket").agg(F.max("merge_id").alias("merge_id"))
    return _stored(spark, location, LINES).join(latest, ["bucket", "merge_id"], "left_semi")


def current_lines(spark: SparkSession, location: str) -> DataFrame:
    """The stored sale lines that are not cancelled."""
    return stored_versions(spark, location).where("NOT voided").select("line_id", "revision", *STAGING_COLUMNS)


def merge_deliveries(deliveries: DataFrame, location: str, buckets: int = 64) -> int:
    """Take new register deliveries up into the stored lines; return how many buckets were rewritten.

    A delivery is one file at one time; those already taken up are skipped.
    ``buckets`` is how many the table is dealt into and must stay the same for it.
    Choose it so that one bucket is a few hundred megabytes.
    """
    spark = deliveries.sparkSession
    ensure_checkpoint_dir(spark)
    committed = _stored(spark, location, BUCKETS)
    merge_id = committed.agg(F.coalesce(F.max("merge_id"), F.lit(0)).alias("m")).first().m + 1
    # Deliveries of a merge that was broken off are not in the log of buckets and are taken up again.
    known = _stored(spark, location, DELIVERIES).where(F.col("merge_id") < merge_id)
    new = deliveries.join(known, DELIVERY, "left_anti").withColumn("bucket", F.pmod(F.hash("line_id"), F.lit(buckets)))
    touched = new.select("bucket").distinct().checkpoint()
    rewritten = touched.count()
    if not rewritten:
        return 0
    before = stored_versions(spark, location).join(touched, "bucket", "left_semi")
    merged = newest_versions(new.select(*LINE_COLUMNS).unionByName(before.select(*LINE_COLUMNS)))
    merged = merged.withColumn("merge_id", F.lit(merge_id)).withColumn("bucket", F.pmod(F.hash("line_id"), F.lit(buckets)))
    replace_partitions(merged.repartition("bucket"), f"{location}/{LINES}", ["merge_id", "bucket"])
    log = new.select(*DELIVERY).distinct().withColumn("merge_id", F.lit(merge_id))
    replace_partitions(log, f"{location}/{DELIVERIES}", ["merge_id"])
    replace_partitions(touched.withColumn("merge_id", F.lit(merge_id)), f"{location}/{BUCKETS}", ["merge_id"])
    return rewritten


# DuckDB statement of the current lines straight from all deliveries.
MERGE_REGISTER_REVISIONS_SQL = f"""
SELECT line_id, revision, {", ".join(STAGING_COLUMNS)}
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY line_id ORDER BY revision DESC, voided DESC,
    {", ".join(f"{c} DESC NULLS LAST" for c in STAGING_COLUMNS)}) AS place
  FROM register_lines
)
WHERE place = 1 AND NOT voided
"""
