"""Declared schemas of the seven bank tables, raw as delivered and cleaned.

Raw tables are always read with these schemas, never with inference, so that a
missing or retyped column is caught before any work starts.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

RAW_CUSTOMERINFO = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("surname", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender_id", T.IntegerType()),
        T.StructField("estimated_salary", MONEY),
        T.StructField("geography_id", T.IntegerType()),
        T.StructField("bank_doj", T.StringType()),
    ]
)

CLEAN_CUSTOMERINFO = T.StructType(
    [f if f.name != "bank_doj" else T.StructField("bank_doj", T.DateType()) for f in RAW_CUSTOMERINFO]
)

CHURN = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("credit_score", T.IntegerType()),
        T.StructField("tenure", T.IntegerType()),
        T.StructField("balance", MONEY),
        T.StructField("num_of_products", T.IntegerType()),
        T.StructField("has_cr_card", T.IntegerType()),
        T.StructField("is_active_member", T.IntegerType()),
        T.StructField("exited", T.IntegerType()),
    ]
)

GEOGRAPHIES = T.StructType(
    [T.StructField("geography_id", T.IntegerType()), T.StructField("geography_location", T.StringType())]
)
GENDER = T.StructType(
    [T.StructField("gender_id", T.IntegerType()), T.StructField("gender_category", T.StringType())]
)
EXITCUSTOMER = T.StructType(
    [T.StructField("exit_id", T.IntegerType()), T.StructField("exit_category", T.StringType())]
)
CREDITCARD = T.StructType(
    [T.StructField("credit_id", T.IntegerType()), T.StructField("category", T.StringType())]
)
RAW_ACTIVECUSTOMER = T.StructType(
    [T.StructField("active_id", T.StringType()), T.StructField("active_category", T.StringType())]
)
CLEAN_ACTIVECUSTOMER = T.StructType(
    [T.StructField("active_id", T.IntegerType()), T.StructField("active_category", T.StringType())]
)

EXITS = T.StructType([T.StructField("customer_id", T.LongType()), T.StructField("exit_date", T.DateType())])
ACCOUNT_SNAPSHOTS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
        T.StructField("tenure", T.IntegerType()),
        T.StructField("balance", MONEY),
    ]
)

# A customer's newest balance and tenure, each with the time of its delivery.
NEWEST_VALUES = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("balance_at", T.TimestampNTZType()),
        T.StructField("balance", MONEY),
        T.StructField("tenure_at", T.TimestampNTZType()),
        T.StructField("tenure", T.IntegerType()),
    ]
)

# An exit with a balance delivered in the time before it.
EXIT_SNAPSHOTS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("exit_date", T.DateType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
        T.StructField("balance", MONEY),
    ]
)

# Dated events, which need no cleaning: table name -> declared schema.
EVENT_SCHEMAS: dict[str, T.StructType] = {"exits": EXITS, "account_snapshots": ACCOUNT_SNAPSHOTS}

# Raw table name -> declared schema, in the order the cleaning job reports them.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "customerinfo": RAW_CUSTOMERINFO,
    "churn": CHURN,
    "geographies": GEOGRAPHIES,
    "gender": GENDER,
    "exitcustomer": EXITCUSTOMER,
    "creditcard": CREDITCARD,
    "activecustomer": RAW_ACTIVECUSTOMER,
}

CLEAN_SCHEMAS: dict[str, T.StructType] = {
    "customerinfo": CLEAN_CUSTOMERINFO,
    "churn": CHURN,
    "geographies": GEOGRAPHIES,
    "gender": GENDER,
    "exitcustomer": EXITCUSTOMER,
    "creditcard": CREDITCARD,
    "activecustomer": CLEAN_ACTIVECUSTOMER,
}

LOOKUP_TABLES = ("geographies", "gender", "exitcustomer", "creditcard", "activecustomer")
