"""Column lists and types of the warehouse tables.

Money is DECIMAL(10,2) per line and DECIMAL(38,2) once summed; keys and
counts are BIGINT.  Sale timestamps carry no time zone (TIMESTAMP_NTZ).
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_TOTAL = T.DecimalType(38, 2)
WIDE_MONEY = T.DecimalType(18, 2)

# The nine columns of a staged sale line, in their stored order.
STAGING_COLUMNS = [
    "transaction_id",
    "sale_date",
    "customer_id",
    "gender",
    "age",
    "product_category",
    "quantity",
    "price_per_unit",
    "total_amount",
]

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("sale_date", T.TimestampNTZType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price_per_unit", MONEY),
        T.StructField("total_amount", MONEY),
    ]
)

# The attributes a staged line must carry to reach the fact: the three
# customer attributes, the category and the sale date.
JOIN_ATTRIBUTES = ["customer_id", "gender", "age", "product_category", "sale_date"]

CUSTOMER_ATTRIBUTES = ["customer_id", "gender", "age"]

FEED_COLUMNS = ["batch_no", "received_at", "file_name"] + STAGING_COLUMNS

FEED_SCHEMA = T.StructType(
    [
        T.StructField("batch_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("file_name", T.StringType()),
    ]
    + STAGING_SCHEMA.fields
)

# Numbered lines of the newer registers: each row is one version of a sale line.
REGISTER_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("voided", T.BooleanType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
        T.StructField("file_name", T.StringType()),
    ]
    + STAGING_SCHEMA.fields
)

DIM_CUSTOMER_COLUMNS = ["customer_key", "customer_id", "gender", "age"]
DIM_PRODUCT_COLUMNS = ["product_key", "product_category"]
DIM_DATE_COLUMNS = ["date_key", "full_date", "day", "month", "year", "day_name", "month_name"]
FACT_COLUMNS = [
    "sales_id",
    "transaction_id",
    "date_key",
    "customer_key",
    "product_key",
    "quantity",
    "price_per_unit",
    "total_amount",
]

PARTITIONED_FACT_COLUMNS = [
    "factsales_key",
    "customer_key",
    "product_key",
    "sale_date",
    "quantity",
    "total_amount",
    "partition_no",
]
