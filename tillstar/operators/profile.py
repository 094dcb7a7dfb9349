"""Column profiles: type and non-NULL count of every column of every table."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROFILE_SCHEMA = "table_name string, column_name string, data_type string, column_value_count bigint"


def _quoted(name: str):
    return F.col("`" + name.replace("`", "``") + "`")


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: its type name and non-NULL count.

    All counts come from one aggregation, so the table is scanned once however
    many columns it has.  Column names with spaces or dots are quoted.  An
    empty table counts 0 for every column.
    """
    fields = df.schema.fields
    counts = df.agg(*[F.count(_quoted(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    cells = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"c{i}").cast("bigint").alias("column_value_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.lit(name).alias("table_name"), F.inline(cells))


def profile_columns(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """The profile of every given table, one row per (table, column)."""
    parts = [profile_table(name, df) for name, df in tables.items()]
    if not parts:
        return spark.createDataFrame([], PROFILE_SCHEMA)
    return reduce(DataFrame.unionByName, parts)


def catalog_tables(spark: SparkSession, namespace: str, skip: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """The stored tables of a catalog namespace, temporary views excluded."""
    found = {}
    for t in spark.catalog.listTables(namespace):
        if t.isTemporary or t.name in skip:
            continue
        found[t.name] = spark.table(f"`{namespace}`.`{t.name}`")
    return found


def stamped(profile: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The profile with ``created_date`` and ``last_modified_date`` set to ``as_of``.

    Without ``as_of`` the session's local time at evaluation is used.
    """
    # The stamp goes through its text form so no time zone can shift it.
    stamp = F.localtimestamp() if as_of is None else F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    return profile.withColumn("created_date", stamp).withColumn("last_modified_date", stamp)


def profile_sql(tables: dict[str, list[tuple[str, str]]]) -> str:
    """A DuckDB statement of the profile of tables given as (column, type) lists."""
    parts = []
    for table, columns in tables.items():
        for column, data_type in columns:
            quoted = '"' + column.replace('"', '""') + '"'
            parts.append(
                f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type, "
                f"CAST(COUNT({quoted}) AS BIGINT) AS column_value_count FROM {table}"
            )
    return "\nUNION ALL ".join(parts)
