"""Import a legacy register export whose fields are raw text.

Every field is trimmed of surrounding spaces (U+0020); an empty result is
NULL.  A record is valid when every non-NULL field parses as its staging type;
otherwise it is quarantined with the name of its first failing field.  Parsing
uses only built-in expressions, so the whole import is one pass of generated
code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.schemas import STAGING_COLUMNS
from tillstar.sources.tables import write_table

EXPORT_SCHEMA = T.StructType(
    [T.StructField("record_no", T.LongType()), T.StructField("file_name", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in STAGING_COLUMNS]
)

_INTEGER = r"\A-?[0-9]+\z"
_MONEY = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"
_MOMENT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read export CSV files with the declared all-text schema, never inferred."""
    return spark.read.csv(path, header=True, schema=EXPORT_SCHEMA, mode="FAILFAST")


def clean_text(c: str) -> Column:
    """A field without surrounding U+0020 spaces; empty becomes NULL."""
    t = F.btrim(F.col(c), F.lit(" "))
    return F.when(t != "", t)


def _typed_integer(t: Column, type_name: str) -> Column:
    return F.when(t.rlike(_INTEGER), t.try_cast(type_name))


def _typed_money(t: Column) -> Column:
    return F.when(t.rlike(_MONEY), t.try_cast("decimal(10,2)"))


def _typed_timestamp(t: Column) -> Column:
    real_day = F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd").isNotNull()
    return F.when(t.rlike(_MOMENT) & real_day, t.try_cast("timestamp_ntz"))


def _parsers() -> dict[str, object]:
    return {
        "transaction_id": lambda t: _typed_integer(t, "bigint"),
        "sale_date": _typed_timestamp,
        "customer_id": lambda t: t,
        "gender": lambda t: t,
        "age": lambda t: _typed_integer(t, "int"),
        "product_category": lambda t: t,
        "quantity": lambda t: _typed_integer(t, "int"),
        "price_per_unit": _typed_money,
        "total_amount": _typed_money,
    }


def parse_export(raw: DataFrame) -> DataFrame:
    """Typed values plus ``first_failure``, the first field that did not parse."""
    cleaned = raw.select("record_no", "file_name", *[clean_text(c).alias(c) for c in STAGING_COLUMNS])
    parsers = _parsers()
    typed = [parsers[c](F.col(c)).alias(f"__{c}") for c in STAGING_COLUMNS]
    parsed = cleaned.select("*", *typed)
    failure = reduce(
        lambda acc, c: acc.when(F.col(c).isNotNull() & F.col(f"__{c}").isNull(), F.lit(c)),
        STAGING_COLUMNS[1:],
        F.when(F.col(STAGING_COLUMNS[0]).isNotNull() & F.col(f"__{STAGING_COLUMNS[0]}").isNull(), F.lit(STAGING_COLUMNS[0])),
    )
    return parsed.withColumn("first_failure", failure)


def valid_records(parsed: DataFrame) -> DataFrame:
    """The records whose every field parsed: ``record_no``, ``file_name`` and the nine typed columns."""
    typed = [F.col(f"__{c}").alias(c) for c in STAGING_COLUMNS]
    return parsed.where(F.col("first_failure").isNull()).select("record_no", "file_name", *typed)


def rejected_records(parsed: DataFrame) -> DataFrame:
    """The other records with ``failing_field`` and their nine trimmed text fields."""
    return parsed.where(F.col("first_failure").isNotNull()).select(
        "record_no", "file_name", F.col("first_failure").alias("failing_field"), *STAGING_COLUMNS
    )


def stage_export(raw: DataFrame, staging_path: str, quarantine_path: str) -> DataFrame:
    """Store valid records as typed staging rows and the rest in quarantine.

    Returns the stored staging rows: ``record_no`` and the nine typed
    columns.  The quarantine keeps ``record_no``, ``file_name``,
    ``failing_field`` and the nine trimmed text fields.  A rerun replaces both.
    """
    parsed = parse_export(raw)
    write_table(valid_records(parsed).drop("file_name"), staging_path)
    write_table(rejected_records(parsed), quarantine_path)
    return raw.sparkSession.read.parquet(staging_path)


STAGE_SALES_IMPORT_SQL = """
WITH t AS (
  SELECT record_no,
         NULLIF(trim(transaction_id, ' '), '') AS transaction_id,
         NULLIF(trim(sale_date, ' '), '') AS sale_date,
         NULLIF(trim(customer_id, ' '), '') AS customer_id,
         NULLIF(trim(gender, ' '), '') AS gender,
         NULLIF(trim(age, ' '), '') AS age,
         NULLIF(trim(product_category, ' '), '') AS product_category,
         NULLIF(trim(quantity, ' '), '') AS quantity,
         NULLIF(trim(price_per_unit, ' '), '') AS price_per_unit,
         NULLIF(trim(total_amount, ' '), '') AS total_amount
  FROM sales_export_text
), v AS (
  SELECT *,
    CASE WHEN regexp_full_match(transaction_id, '-?[0-9]+') THEN TRY_CAST(transaction_id AS BIGINT) END AS t_id,
    CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
         THEN TRY_CAST(sale_date AS TIMESTAMP) END AS t_date,
    CASE WHEN regexp_full_match(age, '-?[0-9]+') THEN TRY_CAST(age AS INTEGER) END AS t_age,
    CASE WHEN regexp_full_match(quantity, '-?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS t_qty,
    CASE WHEN regexp_full_match(price_per_unit, '-?[0-9]+([.][0-9]{1,2})?')
         THEN TRY_CAST(price_per_unit AS DECIMAL(10,2)) END AS t_price,
    CASE WHEN regexp_full_match(total_amount, '-?[0-9]+([.][0-9]{1,2})?')
         THEN TRY_CAST(total_amount AS DECIMAL(10,2)) END AS t_total
  FROM t
)
SELECT record_no, t_id AS transaction_id, t_date AS sale_date, customer_id, gender, t_age AS age,
       product_category, t_qty AS quantity, t_price AS price_per_unit, t_total AS total_amount
FROM v
WHERE (transaction_id IS NULL OR t_id IS NOT NULL) AND (sale_date IS NULL OR t_date IS NOT NULL)
  AND (age IS NULL OR t_age IS NOT NULL) AND (quantity IS NULL OR t_qty IS NOT NULL)
  AND (price_per_unit IS NULL OR t_price IS NOT NULL) AND (total_amount IS NULL OR t_total IS NOT NULL)
"""
