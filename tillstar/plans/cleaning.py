"""One spelling for each customer, gender and category of the staged lines.

Text takes the composed Unicode form, white space is evened out, and categories that
differ only in case take their commonest spelling.  Only text outside ASCII can change
its Unicode form, and there are few such values, so each is looked at once in Python
and joined back; everything else is built-in expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.functions.rows import each_lower
from tillstar.schemas import STAGING_COLUMNS
from tillstar.sources.tables import write_table

TEXT_COLUMNS = ["customer_id", "gender", "product_category"]

# The characters with the Unicode property White_Space.
WHITE_SPACE = r"[\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"


@F.pandas_udf(T.StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in the Unicode normalisation form NFC."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def _compose(stg: DataFrame) -> DataFrame:
    """The text columns in composed form, by way of their distinct values outside ASCII."""
    odd = lambda c: F.col(c).rlike(r"[^\x00-\x7F]")
    values = [stg.where(odd(c)).select(F.col(c).alias("given")) for c in TEXT_COLUMNS]
    forms = values[0].union(values[1]).union(values[2]).distinct().select("given", composed("given").alias("form"))
    forms = forms.where("given <> form")
    for c in TEXT_COLUMNS:
        own = forms.select(F.col("given").alias(c), F.col("form").alias(f"__{c}"))
        stg = stg.join(own, c, "left").withColumn(c, F.coalesce(f"__{c}", c)).drop(f"__{c}")
    return stg


def even_spaces(c: str) -> Column:
    """Text with one plain space for each run of white space and none at its ends; empty becomes NULL."""
    even = F.btrim(F.regexp_replace(c, f"{WHITE_SPACE}+", " "), F.lit(" "))
    return F.when(even != "", even)


def _main_spellings(df: DataFrame) -> DataFrame:
    """Each category's spelling beside the commonest one that differs from it in case only."""
    counts = df.where("product_category IS NOT NULL").groupBy("product_category").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("folded", each_lower("product_category"))
    best = counts.groupBy("folded").agg(F.min(F.struct(-F.col("n"), "product_category")).alias("best"))
    return counts.join(best, "folded").select("product_category", F.col("best.product_category").alias("main"))


def clean_lines(stg: DataFrame) -> DataFrame:
    """The staged lines with cleaned customer ids, genders and categories; rows and numbers stay.

    Customer ids take the letters A-Z for a-z.  ``f`` and ``female`` in any case become
    ``Female``, ``m`` and ``male`` become ``Male``; other genders stay.  Of category
    spellings with equally many rows the lowest by code point wins.
    """
    text = _compose(stg.select(*STAGING_COLUMNS)).withColumns({c: even_spaces(c) for c in TEXT_COLUMNS})
    letters = "abcdefghijklmnopqrstuvwxyz"
    gender = F.lower("gender")
    named = text.withColumns({
        "customer_id": F.translate("customer_id", letters, letters.upper()),
        "gender": F.when(gender.isin("f", "female"), "Female").when(gender.isin("m", "male"), "Male").otherwise(F.col("gender")),
    })
    return named.join(_main_spellings(named), "product_category", "left").withColumn("product_category", F.col("main")).select(*STAGING_COLUMNS)


def clean_staging(stg: DataFrame, path: str) -> DataFrame:
    """Store the cleaned staging table at ``path`` and read it back."""
    write_table(clean_lines(stg), path)
    return stg.sparkSession.read.parquet(path)


# DuckDB statement of the cleaned table.
_CLEAN = "NULLIF(trim(regexp_replace(nfc_normalize({c}), '[\\t-\\r \\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+', ' ', 'g'), ' '), '')"
CLEAN_STAGING_SQL = f"""
WITH t AS (
  SELECT * REPLACE (translate({_CLEAN.format(c="customer_id")}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS customer_id,
    {_CLEAN.format(c="gender")} AS gender, {_CLEAN.format(c="product_category")} AS product_category)
  FROM stg_sales
), spellings AS (
  SELECT folded, ARG_MIN(product_category, (-n, product_category)) AS main
  FROM (SELECT lower(product_category) AS folded, product_category, COUNT(*) AS n FROM t GROUP BY 1, 2)
  WHERE folded IS NOT NULL GROUP BY folded
)
SELECT transaction_id, sale_date, customer_id,
  CASE WHEN lower(gender) IN ('f', 'female') THEN 'Female' WHEN lower(gender) IN ('m', 'male') THEN 'Male' ELSE gender END AS gender,
  age, main AS product_category, quantity, price_per_unit, total_amount
FROM t LEFT JOIN spellings ON lower(product_category) = folded
"""
