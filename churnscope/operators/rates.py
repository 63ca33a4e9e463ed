"""Distinct-customer counts and exit rates per segment.

"Customers" means distinct customer numbers. Counting two different distinct sets in
one aggregate makes Spark expand every row once per set; instead each customer is
first reduced to one row per segment (shuffle on segment and customer, with
map-side partial aggregation), and the segment totals are then plain sums over
those rows (a second, tiny shuffle on the segment only). A hot segment therefore
never gathers its raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions.numeric import percent


def per_customer_flags(df: DataFrame, keys: Sequence[str], flags: dict[str, Column]) -> DataFrame:
    """One row per segment key and customer; each flag is 1 if any of its rows has it."""
    return df.groupBy(*keys, "customer_id").agg(
        *[F.max(F.coalesce(cond, F.lit(False)).cast("int")).alias(name) for name, cond in flags.items()]
    )


def customer_exit_rates(df: DataFrame, keys: Sequence[str], places: int = 2) -> DataFrame:
    """Per segment: distinct customers, distinct customers with an exited row, and their rate.

    ``keys`` name columns of ``df``; a customer whose rows fall in two segments
    counts in both.
    """
    per_customer = per_customer_flags(df, keys, {"_exited": F.col("exited") == 1})
    return (
        per_customer.groupBy(*keys)
        .agg(F.count("*").alias("customers"), F.sum("_exited").cast("long").alias("exited_customers"))
        .withColumn("exit_rate", percent(F.col("exited_customers"), F.col("customers"), places))
    )


def joined_exit_rates(
    customers: DataFrame, customer_keys: Sequence[str], accounts: DataFrame, account_keys: Sequence[str] = (), places: int = 2
) -> DataFrame:
    """Exit rates per segment over the customer-to-account join, without building the pairs.

    ``customer_keys`` are columns of ``customers`` and ``account_keys`` columns of
    ``accounts``. Each side is reduced to its distinct (customer, keys) rows (the
    account side keeping whether any of them is exited) before the join, so a
    customer delivered many times costs one row per side.
    """
    left = customers.select("customer_id", *customer_keys).distinct()
    right = per_customer_flags(accounts, account_keys, {"_exited": F.col("exited") == 1})
    keys = [*customer_keys, *account_keys]
    return (
        left.join(right, "customer_id")
        .groupBy(*keys)
        .agg(F.count("*").alias("customers"), F.sum("_exited").cast("long").alias("exited_customers"))
        .withColumn("exit_rate", percent(F.col("exited_customers"), F.col("customers"), places))
    )
