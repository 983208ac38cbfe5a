"""Landed transaction table: declared schema, export column names, NaN cleanup.

The platform lands transactions as a Parquet table with snake_case columns
(``txn_raw``). Every job in this library works on the export names
(``TransactionId``, ``CustomerId``, ``Amount`` ...), so the reader renames
columns once, turns NaN amounts into nulls, and fails fast when a stored
column is missing or has another type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Landed columns in stored order, with their Spark types.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("subscription_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("currency_code", T.StringType()),
        T.StructField("country_code", T.IntegerType()),
        T.StructField("provider_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("channel_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("value", T.LongType()),
        T.StructField("transaction_start_time", T.TimestampType()),
        T.StructField("pricing_strategy", T.IntegerType()),
        T.StructField("fraud_result", T.IntegerType()),
    ]
)


def export_name(raw_name: str) -> str:
    """``transaction_start_time`` -> ``TransactionStartTime``."""
    return "".join(part.capitalize() for part in raw_name.split("_"))


EXPORT_SCHEMA = T.StructType(
    [T.StructField(export_name(f.name), f.dataType) for f in RAW_SCHEMA.fields]
)

# Export-name columns the customer jobs use.
TXN_ID = "TransactionId"
CUSTOMER = "CustomerId"
AMOUNT = "Amount"
TIME = "TransactionStartTime"
CATEGORY = "ProductCategory"
CHANNEL = "ChannelId"


def nan_to_null(col: Column) -> Column:
    """A double column with NaN replaced by null (NaN means 'missing' here)."""
    return F.nanvl(col, F.lit(None).cast("double"))


def check_schema(df: DataFrame, expected: T.StructType, table: str) -> None:
    """Fail when a declared column is missing or stored with another type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in expected.fields:
        if field.name not in actual:
            raise ValueError(f"{table}: column {field.name} is missing")
        if actual[field.name] != field.dataType:
            raise ValueError(
                f"{table}: column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Scan the landed table with its declared columns, in declared order."""
    df = spark.read.parquet(path)
    check_schema(df, RAW_SCHEMA, "txn_raw")
    return df.select(*[f.name for f in RAW_SCHEMA.fields])


def to_export_names(raw: DataFrame) -> DataFrame:
    """Rename landed columns to export names; NaN amounts become null."""
    cols = []
    for f in RAW_SCHEMA.fields:
        c = F.col(f.name)
        if f.name == "amount":
            c = nan_to_null(c)
        cols.append(c.alias(export_name(f.name)))
    return raw.select(*cols)


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Every landed row under export names, NaN amounts as null, nothing dropped."""
    return to_export_names(read_raw(spark, path))


def unusable_row_counts(txn: DataFrame) -> DataFrame:
    """One row counting rows that feature jobs cannot fully use.

    ``null_customer`` rows form no customer, ``null_time`` rows add nothing to
    recency or span, ``null_amount`` rows (null or NaN) add nothing to spend.
    """
    return txn.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(CUSTOMER).isNull()).alias("null_customer"),
        F.count_if(F.col(TIME).isNull()).alias("null_time"),
        F.count_if(F.col(AMOUNT).isNull()).alias("null_amount"),
    )


READ_TRANSACTIONS_SQL = """
SELECT transaction_id AS TransactionId, batch_id AS BatchId, account_id AS AccountId,
       subscription_id AS SubscriptionId, customer_id AS CustomerId,
       currency_code AS CurrencyCode, country_code AS CountryCode,
       provider_id AS ProviderId, product_id AS ProductId,
       product_category AS ProductCategory, channel_id AS ChannelId,
       CASE WHEN isnan(amount) THEN NULL ELSE amount END AS Amount,
       value AS Value, transaction_start_time AS TransactionStartTime,
       pricing_strategy AS PricingStrategy, fraud_result AS FraudResult
FROM txn_raw
"""
