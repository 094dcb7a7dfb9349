"""Reading the warehouse's raw inputs and writing stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.operators.integrity import key_violations
from tillstar.schemas import FEED_COLUMNS, FEED_SCHEMA, REGISTER_SCHEMA, STAGING_SCHEMA


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast each to its declared type.

    Binding by name, never by position, keeps reordered input files safe; the
    casts run under the session's ANSI mode, so a value that does not fit
    raises instead of turning NULL.
    """
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def stage_sales(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Import raw sale lines into typed staging rows.

    Parquet inputs are conformed by column name; CSV inputs are read as text
    with a header, never with an inferred schema, then cast by name.
    """
    if fmt == "csv":
        raw = spark.read.csv(path, header=True, mode="FAILFAST")
        raw = raw.select([F.when(F.col(c) != "", F.col(c)).alias(c) for c in raw.columns])
    else:
        raw = spark.read.parquet(path)
    return conform(raw, STAGING_SCHEMA)


def read_staging(spark: SparkSession, folder: str) -> DataFrame:
    """The typed staging import ``stg_sales`` of an input folder."""
    return conform(read_table(spark, folder, "stg_sales"), STAGING_SCHEMA)


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The later daily feed batches ``sales_feed`` of an input folder."""
    return conform(read_table(spark, folder, "sales_feed"), FEED_SCHEMA).select(FEED_COLUMNS)


def read_register(spark: SparkSession, folder: str) -> DataFrame:
    """The numbered register deliveries ``register_lines`` of an input folder."""
    return conform(read_table(spark, folder, "register_lines"), REGISTER_SCHEMA)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Store ``df`` in a partitioned table, replacing only the partitions that it holds."""
    write_table(df, path, partition_by=partition_by, options={"partitionOverwriteMode": "dynamic"})


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Store a DataFrame as a Parquet table at ``path``."""
    writer = df.write.mode(mode).format("parquet")
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def release_name(spark: SparkSession, qualified: str) -> None:
    """Free a catalog name held by an external table, leaving its files alone.

    Dropping an external table removes only its catalog entry.  A managed
    table owns its files, so a name held by one is refused rather than freed.
    """
    if not spark.catalog.tableExists(qualified):
        return
    kind = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where("col_name = 'Type'").first()
    if kind is None or kind.data_type.strip().upper() != "EXTERNAL":
        raise ValueError(f"{qualified} is a managed table; refusing to replace it")
    spark.sql(f"DROP TABLE {qualified}")


def register_table(spark: SparkSession, namespace: str, name: str, path: str) -> str:
    """Name a stored Parquet table in the catalog, replacing an older external entry."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    qualified = f"`{namespace}`.`{name}`"
    release_name(spark, qualified)
    spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")
    return qualified


def create_table(spark: SparkSession, qualified: str, ddl: str, path: str, partition_by: list[str] | None = None) -> None:
    """Create a typed Parquet table at ``path`` from a column DDL string."""
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({ddl}) USING parquet{parts} LOCATION '{path}'")


def refuse_bad_keys(df: DataFrame, key: list[str], stored: DataFrame | None = None) -> None:
    """Raise if ``key`` is NULL or repeated in ``df``, or already taken in ``stored``."""
    bad = key_violations(df, key).drop("row_count")
    if stored is not None:
        taken = df.select(*key).join(stored.select(*key), key, "left_semi")
        bad = bad.unionByName(taken.withColumn("violation", F.lit("stored already")))
    shown = bad.limit(5).collect()
    if shown:
        raise ValueError(f"primary key ({', '.join(key)}) refused: " + "; ".join(str(r.asDict()) for r in shown))


def insert_by_name(df: DataFrame, qualified: str, overwrite: bool = False, key: list[str] | None = None) -> None:
    """Insert ``df`` into a stored table, matching columns by name.

    Each column is cast to the table's declared type under ANSI rules, so a
    value that does not fit raises instead of being stored as NULL.  Columns the
    table has but ``df`` lacks take their declared default, else NULL.  With a
    primary ``key``, nothing is stored if a key is NULL, repeated or taken.
    """
    spark = df.sparkSession
    target = spark.table(qualified)
    given = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema.fields if f.name in df.columns])
    if key:
        refuse_bad_keys(given, key, None if overwrite else target)
    spark.sql(f"INSERT {'OVERWRITE' if overwrite else 'INTO'} {qualified} BY NAME SELECT * FROM {{given}}", given=given)


def retype_column(df: DataFrame, column: str, data_type: str | T.DataType) -> DataFrame:
    """Change one column's type in place, keeping its position and every row."""
    return df.select([F.col(c).cast(data_type).alias(c) if c == column else F.col(c) for c in df.columns])


def preview_table(df: DataFrame, n: int = 100) -> DataFrame:
    """Any ``n`` rows of a table, for a person to inspect."""
    return df.limit(n)


# DuckDB statement of the retyped staging table.
RETYPE_TRANSACTION_ID_SQL = """
SELECT CAST(transaction_id AS VARCHAR) AS transaction_id, sale_date, customer_id, gender, age,
       product_category, quantity, price_per_unit, total_amount
FROM stg_sales
"""
